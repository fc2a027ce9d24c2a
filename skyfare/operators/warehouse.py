"""Warehouse maintenance: table setup, history export and id assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfare import schemas
from skyfare.session import new_run_dir
from skyfare.sources.tables import empty, read_parquet, table_path, typed

NOT_NULL_EXTRA = {"snapshot_id", "search_id", "collected_at", "run_id", "started_at", "status"}


def declared_columns(spark: SparkSession) -> DataFrame:
    """One row per declared warehouse column: table, name, position, Spark type and not-null rule."""
    rows = []
    for table, schema in schemas.WAREHOUSE.items():
        for pos, f in enumerate(schema.fields, start=1):
            not_null = table in ("routes", "search_configs") or f.name in NOT_NULL_EXTRA
            rows.append((table, f.name, pos, f.dataType.simpleString(), not_null))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, column_pos int, spark_type string, not_null boolean")


def setup_warehouse(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Create each absent warehouse table empty, with its schema; report columns and row counts.

    Existing tables are never altered or emptied, so running it again
    changes nothing.
    """
    counts = []
    for table, schema in schemas.WAREHOUSE.items():
        path = table_path(warehouse_dir, table)
        df = read_parquet(spark, path)
        if df is None:
            empty(spark, schema).write.mode("errorifexists").parquet(path)
            df = read_parquet(spark, path)
        counts.append(typed(df, schema).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(table).alias("table_name"), "row_count"))
    counted = counts[0]
    for c in counts[1:]:
        counted = counted.unionByName(c)
    return declared_columns(spark).join(counted, "table_name").select(
        "table_name", "column_name", "column_pos", "spark_type", "not_null", "row_count")


def export_fare_history(facts: DataFrame, out_dir: str, partitions: int | None = None) -> None:
    """Write fare facts into ``collected_date=...`` folders, replacing only the dates present.

    Rows are range-partitioned on (collected_date, snapshot_id) so a busy
    day is split over several tasks and files, and each file is sorted by
    snapshot id, so Parquet min/max statistics skip row groups on id ranges.  Dynamic partition overwrite replaces
    exactly the dates written; the commit protocol publishes a date's
    files only when the job succeeds.
    """
    spark = facts.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dated = facts.withColumn("collected_date", F.to_date("collected_at"))
    (dated.repartitionByRange(n, "collected_date", "snapshot_id")
          .sortWithinPartitions("collected_date", "snapshot_id")
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy("collected_date").parquet(out_dir))


def history_partitions(exported: DataFrame, dates: DataFrame) -> DataFrame:
    """Per written date: rows, distinct runs, snapshot id range and price sum."""
    return (exported.join(dates, "collected_date", "left_semi")
            .groupBy("collected_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("collected_at").alias("runs"),
                 F.min("snapshot_id").alias("min_snapshot_id"), F.max("snapshot_id").alias("max_snapshot_id"),
                 F.sum("price_total").cast("decimal(22,2)").alias("price_sum")))


def assign_ids(df: DataFrame, order_cols: list, start, id_col: str) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order_cols`` order, without a global window.

    Rows are range-partitioned and sorted; each partition's size is counted
    (one small row per partition), turned into offsets by a window over
    those counts, and joined back.  ``start`` may be a literal or a scalar
    subquery column.  Range bounds come from a sample and may differ from one
    evaluation to the next, so the placed rows are written once, and both the
    counts and the numbering read what was written.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # monotonically_increasing_id is (partition index << 33) + position in
    # the partition, so the position falls out without another shuffle.
    ranged = (df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__local", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("__pid").cast("bigint"), 33) + 1))
    folder = new_run_dir(spark, "ids")
    ranged.write.parquet(folder)
    ranged = spark.read.schema(ranged.schema).parquet(folder)
    sizes = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (ranged.join(F.broadcast(offsets.select("__pid", "__offset")), "__pid")
            .withColumn(id_col, (F.lit(start) if not isinstance(start, F.Column) else start).cast("bigint")
                        + F.col("__offset") + F.col("__local"))
            .drop("__pid", "__local", "__offset"))
