"""Streaming jobs: incremental normalization, running cheapest fares, alerts and run status."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from skyfare.functions import expressions as X
from skyfare.functions.offers import kept_count
from skyfare.operators import offers as O
from skyfare.operators.facts import MAX_BROADCAST_DIMS, checked_broadcast, search_dims
from skyfare.operators.reports import GROUP4
from skyfare.sources.tables import read_parquet
from skyfare.streaming.sources import use_rocksdb_state


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


# -------------------------------------------------------- incremental loads

def incremental_normalize(responses: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Append the kept offers of arriving responses to a Parquet table at ``out_dir``.

    Every (response_id, offer_pos) ever seen stays in the de-duplication
    state, so a copy is recognised however late it comes, and nothing is
    dropped as late.
    """
    use_rocksdb_state(responses.sparkSession)
    return _run(O.normalize_offers(responses).writeStream.format("parquet").option("path", out_dir).outputMode("append"),
                checkpoint, available_now)


def incremental_replay(files: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Append the kept offers of arriving archive files, each (file_name, offer_pos) once."""
    use_rocksdb_state(files.sparkSession)
    return _run(O.replay_archive(files).writeStream.format("parquet").option("path", out_dir).outputMode("append"),
                checkpoint, available_now)


# ------------------------------------------------------------ live reports

def running_cheapest(snapshots: DataFrame, search_configs: DataFrame, routes: DataFrame) -> DataFrame:
    """Streaming aggregate: cheapest price and newest check per route, date and search currency.

    The searches are counted when the stream starts and broadcast within the
    bound, so a search with a large share of the snapshots stays spread.
    """
    dims = search_dims(search_configs, routes).select("search_id", *GROUP4)
    return (snapshots.select("search_id", "price_total", "collected_at")
            .join(checked_broadcast(dims, MAX_BROADCAST_DIMS), "search_id")
            .groupBy(*GROUP4)
            .agg(F.min("price_total").alias("cheapest_price"), F.max("collected_at").alias("last_checked")))


def streaming_cheapest(snapshots: DataFrame, search_configs: DataFrame, routes: DataFrame, out_dir: str,
                       checkpoint: str, available_now: bool = True):
    """Keep ``out_dir`` equal to the cheapest-by-route table of every snapshot seen so far.

    The aggregate's state lives in the checkpoint; each trigger rewrites the
    result table from it, so a replayed trigger writes the same table again.
    """
    use_rocksdb_state(snapshots.sparkSession)
    agg = running_cheapest(snapshots, search_configs, routes)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    return _run(agg.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, available_now)


def streaming_alerts(snapshots: DataFrame, search_configs: DataFrame, routes: DataFrame, thresholds: DataFrame,
                     out_dir: str, checkpoint: str, available_now: bool = True):
    """Raise each group's alert once, when its cheapest fare first drops below its threshold.

    ``out_dir/current`` holds the groups below their threshold now, with the
    current minimum; ``out_dir/emitted`` logs every alert once, at the
    trigger it first fired.  A replayed trigger finds its alerts already in
    the log and emits nothing twice.
    """
    spark = snapshots.sparkSession
    use_rocksdb_state(spark)
    agg = running_cheapest(snapshots, search_configs, routes)
    emitted_dir, current_dir = f"{out_dir}/emitted", f"{out_dir}/current"

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("cheapest_price").isNotNull()).select(
            X.route_key().alias("route_key"), "departure_date", "currency", F.col("cheapest_price").alias("price"))
        below = (rows.join(thresholds.select("route_key", "threshold"), "route_key")
                 .filter(F.col("price") < F.col("threshold")))
        below.write.mode("overwrite").parquet(current_dir)
        current = spark.read.parquet(current_dir)
        seen = read_parquet(spark, emitted_dir)
        fresh = current if seen is None else current.join(
            seen.select("route_key", "departure_date", "currency"), ["route_key", "departure_date", "currency"],
            "left_anti")
        fresh.withColumn("emitted_batch", F.lit(batch_id)).write.mode("append").parquet(emitted_dir)

    return _run(agg.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, available_now)


# -------------------------------------------------------------- run status

RUN_STATUS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_inserted", T.IntegerType()),
    T.StructField("rows_written", T.LongType()),
])
RUN_STATE_SCHEMA = T.StructType([
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("seqs", T.ArrayType(T.IntegerType())),
    T.StructField("readable", T.ArrayType(T.BooleanType())),
    T.StructField("kept", T.ArrayType(T.IntegerType())),
])


def _run_status(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold a run's responses into its state (one entry per request) and emit its current audit."""
    (run_id,) = key
    requests: dict[int, tuple[bool, int]] = {}
    started = None
    if state.exists:
        started, seqs, readable, kept = state.get
        requests = {s: (r, k) for s, r, k in zip(seqs, readable, kept)}
    for pdf in batches:
        for seq, ok, n, ts in zip(pdf["request_seq"], pdf["readable"], pdf["kept"], pdf["run_started_at"]):
            requests[int(seq)] = (bool(ok), int(n))
            started = ts if started is None else min(started, ts)
    failing = [s for s, (ok, _) in requests.items() if not ok]
    first_fail = min(failing) if failing else None
    written = sum(n for s, (ok, n) in requests.items() if ok and (first_fail is None or s < first_fail))
    status = "error" if first_fail is not None else ("no_data" if written == 0 else "success")
    seqs = sorted(requests)
    state.update((started, seqs, [requests[s][0] for s in seqs], [requests[s][1] for s in seqs]))
    yield pd.DataFrame({"run_id": [run_id], "started_at": [started], "status": [status],
                        "rows_inserted": [written if status == "success" else 0], "rows_written": [written]})


def run_status_updates(responses: DataFrame) -> DataFrame:
    """Per-run audit rows, re-emitted whenever a run's responses arrive.

    Each response is reduced JVM-side to (run, seq, readable, kept offers)
    before it reaches Python; a run's state holds one entry per request, so
    it stays as small as the run's search plan, and a repeated response
    simply overwrites its own entry.
    """
    p = O.parsed_responses(responses).select(
        "run_id", "run_started_at", "request_seq", "readable",
        F.coalesce(kept_count(F.col("data")), F.lit(0)).cast("int").alias("kept"))
    return p.groupBy("run_id").applyInPandasWithState(
        _run_status, RUN_STATUS_SCHEMA, RUN_STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def streaming_run_status(responses: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Keep ``out_dir`` holding each run's current audit row, one ``run_id=`` partition per run."""
    use_rocksdb_state(responses.sparkSession)
    updates = run_status_updates(responses)

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id").parquet(out_dir))

    return _run(updates.writeStream.outputMode("update").foreachBatch(publish), checkpoint, available_now)
