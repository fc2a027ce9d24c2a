"""Ingest jobs: plan and fetch searches, archive responses, upsert dimensions, load runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare import schemas
from skyfare.operators import ingest as I
from skyfare.operators import offers as O
from skyfare.operators import planning as PL
from skyfare.operators import rollup as RO
from skyfare.session import apply_settings, new_run_dir
from skyfare.sources.tables import Tables, read_parquet, table_path
from skyfare.sources.warehouse import ConcurrentLoad, Warehouse

MOST_ATTEMPTS = 5        # of a load that meets others


def search_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return PL.search_plan(t.watch_routes, t.watch_dates, t.search_settings)


def request_params(spark: SparkSession, base_dir: str) -> DataFrame:
    return PL.request_params(search_plan(spark, base_dir))


def fetch_offers(spark: SparkSession, base_dir: str, transport_factory=None, out_dir: str | None = None) -> DataFrame:
    """Send every planned request from the executors and write the answers; return them as read back.

    Without a ``transport_factory`` the replies recorded in the folder's
    ``service_replies`` table stand in for the service.
    """
    plan = search_plan(spark, base_dir)
    if transport_factory is None:
        transport_factory = PL.RecordedService.of(plan, spark.read.parquet(table_path(base_dir, "service_replies")))
    out = out_dir or f"{new_run_dir(spark, 'fetch_offers')}/answers"
    PL.fetch_offers(plan, transport_factory).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


ARCHIVE_COLUMNS = ["response_id", "file_name", "offer_count", "run_id", "request_seq", "run_started_at",
                   "fetched_at", *O.REQUEST_FIELDS]


def write_archive(records: DataFrame, archive_dir: str) -> None:
    """Write archive records (with their offer arrays) into ``fetch_date=``/``run_id=`` folders.

    Dynamic partition overwrite replaces exactly the runs written.  What the
    archive already holds of these runs is written along with the new
    records, so a late response joins its run, and archiving a response again
    replaces rather than duplicates it.
    The rows are rebalanced on (fetch_date, run_id): each run is written by
    one task into one file, unless it is large, in which case AQE splits it
    over several tasks of the advisory partition size, so a run holding a
    third of the data does not fall to a single task.
    """
    spark = records.sparkSession
    if read_parquet(spark, archive_dir) is not None:
        staged = new_run_dir(spark, "archive-merge")
        old = read_archive(spark, archive_dir)
        records.write.parquet(f"{staged}/new")
        new = spark.read.parquet(f"{staged}/new")
        touched = new.select("run_id", F.to_date("fetched_at").alias("fetch_date")).distinct()
        kept = (old.join(touched, ["run_id", "fetch_date"], "left_semi")
                .join(new.select("response_id"), "response_id", "left_anti"))
        new.unionByName(kept.select(*new.columns)).write.parquet(f"{staged}/merged")
        records = spark.read.parquet(f"{staged}/merged")
    (records.withColumn("fetch_date", F.to_date("fetched_at"))
     .hint("rebalance", "fetch_date", "run_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("fetch_date", "run_id").parquet(archive_dir))


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    # Folder names carry no types.
    return (spark.read.parquet(archive_dir).withColumn("run_id", F.col("run_id").cast("bigint"))
            .withColumn("fetch_date", F.col("fetch_date").cast("date")))


def archive_responses(spark: SparkSession, base_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Archive every successful non-empty response; return the records as read back."""
    out = archive_dir or f"{new_run_dir(spark, 'archive')}/raw"
    write_archive(O.archive_records(Tables(spark, base_dir).fetch_responses), out)
    return read_archive(spark, out).select(*ARCHIVE_COLUMNS)


def _upsert_routes(spark, wh: Warehouse, responses: DataFrame) -> DataFrame:
    requests = I.ok_requests(O.response_outcomes(responses))
    added = wh.stage(I.new_routes(requests, wh.table("routes")), "routes")
    wh.append("routes", added)
    return added


def upsert_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append routes requested by successful non-empty responses and missing from routes."""
    wh = Warehouse(spark, base_dir, new_run_dir(spark, "upsert_routes"))
    added = _upsert_routes(spark, wh, Tables(spark, base_dir).fetch_responses)
    wh.commit()
    return added


def upsert_search_configs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append missing routes, then the missing search configurations with their route ids."""
    wh = Warehouse(spark, base_dir, new_run_dir(spark, "upsert_search_configs"))
    responses = Tables(spark, base_dir).fetch_responses
    _upsert_routes(spark, wh, responses)
    requests = I.ok_requests(O.response_outcomes(responses))
    added = wh.stage(I.new_search_configs(requests, wh.table("routes"), wh.table("search_configs")), "configs")
    wh.append("search_configs", added.drop("origin", "destination"))
    wh.commit()
    return added.select("search_id", F.col("origin").alias("origin_iata"),
                        F.col("destination").alias("destination_iata"), "departure_date", "adults", "cabin",
                        "currency", "non_stop")


def _runs_to_load(fetch_responses: DataFrame, wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Responses not loaded before, and all responses of their runs.

    A response may arrive after its run was loaded.  The run is then loaded
    again from everything known of it, which may change its outcome.  Runs
    that another warehouse loaded are left alone.
    """
    loaded = wh.added("loaded_responses").select(*schemas.FETCH_RESPONSES.fieldNames())
    fresh = fetch_responses.join(loaded.select("response_id"), "response_id", "left_anti")
    elsewhere = (wh.table("ingest_runs").where("status <> 'running'").select("run_id")
                 .join(loaded.select("run_id"), "run_id", "left_anti"))
    fresh = wh.stage(fresh.join(elsewhere, "run_id", "left_anti").select(*schemas.FETCH_RESPONSES.fieldNames()), "responses")
    earlier = loaded.join(fresh.select("run_id").distinct(), "run_id", "left_semi")
    return fresh, fresh.unionByName(earlier)


def _run_ids(runs: DataFrame) -> list[int]:
    """The different ``run_id`` values of a table with a row or more per run."""
    return [row.run_id for row in runs.select("run_id").distinct().collect()]


def log_started_runs(fetch_responses: DataFrame, wh: Warehouse) -> DataFrame:
    """Log every run without an audit row as running, so that a load that crashes leaves a trace.

    The load later replaces the row by the run's outcome.
    """
    rows = wh.stage(I.started_runs(fetch_responses, wh.table("ingest_runs")), "started-runs")
    runs = _run_ids(rows)
    if runs:
        wh.replace_runs("ingest_runs", rows, runs)
        wh.commit()
    return rows


def run_start_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log the fetched runs of ``base_dir`` that no audit row names."""
    return log_started_runs(Tables(spark, base_dir).fetch_responses, Warehouse(spark, base_dir, new_run_dir(spark, "start_log")))


def fetch_retry_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests of the fetched runs that are worth sending again, in the order they were sent."""
    return I.retry_plan(Tables(spark, base_dir).fetch_responses)


def ingest(spark: SparkSession, fetch_responses: DataFrame, wh: Warehouse, archive_dir: str) -> DataFrame:
    """Load every response in ``fetch_responses`` not loaded before; return the audit rows of their runs.

    New runs are logged as running and their responses archived.  Then new
    routes, new search configs, snapshots with their price roll-up, audit rows
    and the loaded responses are written, and one commit makes them count together.  Each run's
    snapshots and audit row replace earlier ones of the same run, so late
    responses and reruns after a stop leave what one whole load would.

    If another load is committed meanwhile, its ids may be the ones chosen
    here.  The load then starts over from what the other one left.
    """
    apply_settings(spark)
    for _ in range(MOST_ATTEMPTS):
        try:
            return _load(fetch_responses, wh, archive_dir)
        except ConcurrentLoad:
            wh.refresh()
    raise ConcurrentLoad(f"{MOST_ATTEMPTS} attempts to load into {wh.append_dir} each met another load")


def _load(fetch_responses: DataFrame, wh: Warehouse, archive_dir: str) -> DataFrame:
    fresh, responses = _runs_to_load(fetch_responses, wh)
    log_started_runs(fresh, wh)
    responses = wh.stage(O.with_document(responses).drop("body"), "parsed-responses")
    # Without the counts of kept and distinct offers, which would take reading every offer once more.
    outcomes = wh.stage(O.response_outcomes(responses).drop("kept", "distinct_offers"), "outcomes")
    stored = I.stored_requests(outcomes)
    offers = wh.stage(
        O.response_offers(responses).filter(F.col("reason").isNull())
         .join(stored.select("response_id"), "response_id", "left_semi").drop("connections"),
        "offers")
    nonempty = stored.filter(F.col("returned") > 0)
    violations = wh.stage(I.length_violations(nonempty, offers), "violations")
    good_requests = nonempty.join(violations.select("run_id"), "run_id", "left_anti")
    good_offers = offers.join(violations.select("run_id"), "run_id", "left_anti")

    records = O.archive_records(responses).join(good_requests.select("response_id"), "response_id", "left_semi")
    write_archive(records, archive_dir)

    routes = wh.stage(I.new_routes(good_requests, wh.table("routes")), "routes")
    wh.append("routes", routes)
    configs = wh.stage(I.new_search_configs(good_requests, wh.table("routes"), wh.table("search_configs")), "configs")
    wh.append("search_configs", configs.drop("origin", "destination"))

    start = F.coalesce(wh.table("fare_snapshots").agg(F.max("snapshot_id")).scalar(), F.lit(0))
    snaps = wh.stage(I.snapshot_rows(good_offers, wh.table("routes"), wh.table("search_configs"), start), "snapshots")
    counts = snaps.groupBy("run_id").agg(F.count(F.lit(1)).alias("stored"))
    audit = wh.stage(I.run_audit(outcomes, counts, violations), "audit")
    runs = _run_ids(audit)
    wh.replace_runs("fare_snapshots",
                    snaps.withColumn("collected_date", F.to_date("collected_at")).sortWithinPartitions("search_id"), runs)
    wh.replace_runs("price_rollup", RO.run_rollup(snaps, "run_id").withColumn("collected_date", F.to_date("snapshot_time")), runs)
    wh.replace_runs("ingest_runs", audit.drop("rows_written"), runs)
    wh.append("loaded_responses", fresh)
    wh.commit()
    return audit


def ingest_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the fetched runs of ``base_dir`` into a warehouse layered over its tables."""
    run_dir = new_run_dir(spark, "ingest")
    wh = Warehouse(spark, base_dir, f"{run_dir}/warehouse")
    return ingest(spark, Tables(spark, base_dir).fetch_responses, wh, f"{run_dir}/archive")
