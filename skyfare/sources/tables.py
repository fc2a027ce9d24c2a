"""Reading the table folder.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files).  Tables are read with their declared
types so that every operator sees the same schema whatever wrote the files;
the casts are no-ops when the stored types already match, and Parquet still
receives the column pruning and filters of each query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from skyfare import schemas
from skyfare.session import apply_settings
from skyfare.sources.files import folder_values


def typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared order and types, absent columns as NULL."""
    present = set(df.columns)
    return df.select([
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet dataset, or None when the path does not exist or holds no data files."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return None
        raise


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, required: bool = True) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema.

    A missing table is an error when ``required``; otherwise it reads as an
    empty DataFrame of the declared schema.
    """
    schema = schemas.ALL_TABLES[name]
    df = read_parquet(spark, table_path(base_dir, name))
    if df is None:
        if required:
            raise FileNotFoundError(f"table {name!r} not found under {base_dir}")
        return empty(spark, schema)
    return typed(df, schema)


def newest_rows(table: DataFrame, dates: list[str]) -> DataFrame:
    """The rows of ``table`` on the newest of ``dates`` that has any, by its folder column ``collected_date``."""
    for date in sorted(dates, reverse=True):
        rows = table.where(F.col("collected_date") == F.lit(date).cast("date"))
        if not rows.isEmpty():
            return rows
    return table.limit(0)


def newest_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshots among which all of the newest collection are.

    Where the table is filed by collection date, these are the newest date's,
    found by folder names, so that no scan reaches further back.
    """
    path = table_path(base_dir, "fare_snapshots")
    dates = [value for value in folder_values(spark, path, "collected_date") if not value.startswith("__")]
    if not dates:
        return read_table(spark, base_dir, "fare_snapshots")
    return typed(newest_rows(spark.read.parquet(path), dates), schemas.FARE_SNAPSHOTS)


class Tables:
    """The tables of one folder, read lazily by attribute: ``Tables(spark, d).routes``.

    Every job starts here, so this applies the session settings the jobs rely
    on, whatever session the caller brings.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        apply_settings(spark)
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.ALL_TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)


def spread(df: DataFrame) -> DataFrame:
    """Spread a CPU-heavy input over every core when its scan yields too few partitions.

    Parsing JSON costs far more than moving the text, so a small file read
    as one or two splits is repartitioned round-robin to the cluster's
    default parallelism.  Large inputs already split into at least that many
    partitions and pass through without a shuffle.  Streaming inputs pass
    through unchanged.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
