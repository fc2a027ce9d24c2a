"""Rewriting many small snapshot files into few, sorted by search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.operators.warehouse import assign_ids

ROWS_PER_FILE = 5_000_000      # some hundred MB of Parquet


def write_by_run(snapshots: DataFrame, folder: str) -> None:
    """Lay snapshots out as loads leave them: a folder per collection date and run."""
    (snapshots.withColumn("collected_date", F.to_date("collected_at"))
     .withColumn("run", F.date_format("collected_at", "yyyyMMdd_HHmmss_SSSSSS"))
     .hint("rebalance", "collected_date", "run")
     .write.partitionBy("collected_date", "run").parquet(folder))


def write_compacted(by_run: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write each collection date's rows into files of about ``rows_per_file`` rows, in order of search.

    A date gets no more files than it had runs.  Its rows are numbered in
    search order and cut at equal distances, so a search with a large share
    of them fills several files instead of one task.
    """
    numbered = assign_ids(by_run, ["collected_date", "search_id", "snapshot_id"], 0, "place")
    cuts = (numbered.groupBy("collected_date")
            .agg(F.count("*").alias("rows"), F.count_distinct("collected_at").alias("runs"), F.min("place").alias("first"))
            .withColumn("files", F.least("runs", F.ceil(F.col("rows") / rows_per_file)))
            .select("collected_date", "first", "files", (F.col("rows") / F.col("files")).alias("per_file")))
    total = cuts.agg(F.sum("files")).first()[0] or 1
    # Range partitioning keeps a file's rows together, and neighbouring files at worst become one.
    (numbered.join(cuts, "collected_date")
     .withColumn("file", F.floor((F.col("place") - F.col("first")) / F.col("per_file")))
     .repartitionByRange(total, "collected_date", "file").sortWithinPartitions("collected_date", "search_id", "snapshot_id")
     .drop("run", "place", "first", "files", "per_file", "file")
     .write.partitionBy("collected_date").parquet(folder))


def changed_dates(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """Collection dates whose rows differ between two layouts, repeats included."""
    def digest(df: DataFrame, name: str) -> DataFrame:
        # Nulls add nothing to a hash, so their places are hashed too.
        row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
        return df.groupBy("collected_date").agg(F.struct(F.count("*"), F.sum(row.cast("decimal(20,0)"))).alias(name))

    return (digest(before, "old").join(digest(after, "new"), "collected_date", "full")
            .where(~F.col("old").eqNullSafe(F.col("new"))).select("collected_date"))


def compaction_report(by_run: DataFrame, compacted: DataFrame) -> DataFrame:
    """Per collection date: files before and after, and what the rewritten files hold."""
    runs = by_run.groupBy("collected_date").agg(F.count_distinct("collected_at").alias("files_before"))
    held = compacted.withColumn("file", F.input_file_name()).groupBy("collected_date").agg(
        F.count_distinct("file").alias("files_after"), F.count("*").alias("rows"),
        F.count_distinct("search_id").alias("searches"), F.min("snapshot_id").alias("min_snapshot_id"),
        F.max("snapshot_id").alias("max_snapshot_id"), F.sum("price_total").cast("decimal(22,2)").alias("price_sum"))
    return runs.join(held, "collected_date").select(
        "collected_date", "files_before", "files_after", "rows", "searches", "min_snapshot_id", "max_snapshot_id", "price_sum")
