"""Warehouse jobs: setup, history export, merging duplicate searches, compaction and rebuilding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare import schemas
from skyfare.operators import compaction as C
from skyfare.operators import facts as FF
from skyfare.operators import ingest as I
from skyfare.operators import quality as Q
from skyfare.operators import rebuild as RB
from skyfare.operators import warehouse as W
from skyfare.session import new_run_dir
from skyfare.sources.tables import Tables, empty, table_path
from skyfare.sources.versions import new_version, publish


def warehouse_setup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create absent warehouse tables in ``base_dir`` and report columns and row counts."""
    return W.setup_warehouse(spark, base_dir)


def export_history(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    facts = FF.fare_facts(t.fare_snapshots, t.search_configs, t.routes)
    W.export_fare_history(facts, out_dir)
    dates = facts.select(F.to_date("collected_at").alias("collected_date")).distinct()
    return W.history_partitions(spark.read.parquet(out_dir), dates)


def fare_history_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export fare facts by collection date into a fresh folder and report each written partition."""
    return export_history(spark, base_dir, f"{new_run_dir(spark, 'fare_history')}/fare_facts")


def merge_searches(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Map duplicate search configs to survivors and write the repointed tables to ``out_dir``.

    ``out_dir`` receives ``fare_snapshots.parquet`` and ``search_configs.parquet``;
    running the job on its own output finds nothing more to merge.
    """
    t = Tables(spark, base_dir)
    mapping = Q.merge_duplicate_searches(t.search_configs, t.fare_snapshots)
    mapping.write.mode("overwrite").parquet(f"{out_dir}/_mapping")
    mapping = spark.read.parquet(f"{out_dir}/_mapping")
    moves = mapping.filter(F.col("search_id") != F.col("keep_id")).count()
    snaps, configs = Q.apply_search_merge(t.fare_snapshots, t.search_configs, mapping, moves)
    configs.write.mode("overwrite").parquet(table_path(out_dir, "search_configs"))
    snaps.write.mode("overwrite").parquet(table_path(out_dir, "fare_snapshots"))
    return mapping


def merge_duplicate_searches(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge_searches(spark, base_dir, new_run_dir(spark, "merge_searches"))


def compact_snapshots(spark: SparkSession, by_run: DataFrame, root: str, rows_per_file: int = C.ROWS_PER_FILE) -> DataFrame:
    """Rewrite snapshots laid out by date and run into few sorted files, as the new current set of ``root``.

    The set is published only after every date's rows are found unchanged;
    until then readers keep the files they had.
    """
    version = new_version(root)
    C.write_compacted(by_run, version, rows_per_file)
    compacted = spark.read.parquet(version)
    changed = C.changed_dates(by_run, compacted, schemas.FARE_SNAPSHOTS.fieldNames()).take(1)
    if changed:
        raise RuntimeError(f"rows of {changed[0].collected_date} changed while they were compacted")
    publish(spark, root, version)
    return C.compaction_report(by_run, compacted)


def snapshot_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact the snapshots of ``base_dir`` and report each collection date."""
    snapshots = Tables(spark, base_dir).fare_snapshots
    root = new_run_dir(spark, "compaction")
    C.write_by_run(snapshots, f"{root}/by-run")
    by_run = spark.read.schema(f"{_ddl(snapshots)}, collected_date date, run string").parquet(f"{root}/by-run")
    return compact_snapshots(spark, by_run, f"{root}/compacted")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


def rebuild_from_archive(spark: SparkSession, raw_offer_files: DataFrame, root: str) -> DataFrame:
    """Build routes, searches and snapshots from archive files, as the new current set of ``root``.

    The set also holds ``rejected_files``: files that add nothing, with the
    reason.  Running it again publishes a new set in place of the old one.
    """
    version = new_version(root)

    def store(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(table_path(version, name))
        return spark.read.schema(df.schema).parquet(table_path(version, name))

    judged = store("archive_files", RB.judged_files(raw_offer_files))
    store("rejected_files", judged.where("reason IS NOT NULL").select("file_name", "reason"))
    files = judged.where("reason IS NULL")
    routes = store("routes", I.new_routes(files, empty(spark, schemas.ROUTES)))
    configs = I.new_search_configs(files, routes, empty(spark, schemas.SEARCH_CONFIGS))
    configs = store("search_configs", configs.drop("origin", "destination"))
    offers = RB.archived_offers(raw_offer_files, files)
    snapshots = store("fare_snapshots", I.snapshot_rows(offers, routes, configs, 0).drop("run_id"))
    publish(spark, root, version)
    return RB.rebuild_report(files, routes, configs, snapshots)


def archive_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the warehouse of ``base_dir`` from its archived responses, beside the existing tables."""
    return rebuild_from_archive(spark, Tables(spark, base_dir).raw_offer_files, new_run_dir(spark, "archive_rebuild"))
