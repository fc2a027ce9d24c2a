"""Tables read as streams of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfare import schemas
from skyfare.sources.tables import table_path, typed

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

BYTES_PER_TRIGGER = 64 << 30     # 64 GB: a backlog is worked off in steps of this size


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, off the JVM heap, so large key sets do not pressure GC."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def table_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` stored at ``path`` (a folder of files or one file)."""
    schema = schemas.ALL_TABLES[name]
    files = spark.read.parquet(path).inputFiles()
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    single = len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1])
    if single:
        folder = path.rstrip("/").rsplit("/", 1)[0]
        stream = reader.option("pathGlobFilter", path.rstrip("/").rsplit("/", 1)[1]).parquet(folder)
    else:
        stream = reader.parquet(path)
    return typed(stream, schema)


def base_table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None):
    return table_stream(spark, table_path(base_dir, name), name, max_files_per_trigger)
