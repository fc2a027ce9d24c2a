"""A fare warehouse kept as Parquet: a read-only base folder plus an append folder.

A load never rewrites a file.  It writes its routes, searches, snapshots, audit
rows and loaded responses into folders that carry its name, and one log entry
makes all of them count at once.  Readers see the loads logged when they opened
the warehouse: a stop after any write leaves the earlier state in force, and so
does a load that finds another one logged since it began.

Loading a run again adds its snapshots and audit row anew, and the log tells
which count.  Snapshots are filed by collection date, so a filter on it skips
whole folders.  Runs have no folders of their own: a load of many small runs
would spend most of its time on creating files.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfare import schemas
from skyfare.sources.files import create_file, exists, folder_values
from skyfare.sources.tables import empty, newest_rows, newest_snapshots, read_parquet, table_path, typed

# The tables whose rows belong to a run, and the columns that name their folders.
BY_RUN = {"fare_snapshots": ["collected_date"], "price_rollup": ["collected_date"], "ingest_runs": []}
LOG_ENTRY = "number long, load string, runs array<long>"


class ConcurrentLoad(RuntimeError):
    """Another load was logged since the warehouse was opened."""


class Warehouse:
    def __init__(self, spark: SparkSession, base_dir: str | None, append_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self.append_dir = append_dir.rstrip("/")
        self.refresh()

    def refresh(self) -> None:
        """See all loads logged by now, and begin a new one."""
        log = f"{self.append_dir}/log"
        entries = self.spark.read.schema(LOG_ENTRY).json(log).collect() if exists(self.spark, log) else []
        self._entries = sorted(entries, key=lambda entry: entry.number)
        self._load = uuid.uuid4().hex
        self._runs: set[int] = set()

    def commit(self) -> None:
        """Make everything written since the warehouse was opened, or since the last commit, count at once."""
        number = self._entries[-1].number + 1 if self._entries else 1
        entry = {"number": number, "load": self._load, "runs": sorted(self._runs)}
        if not create_file(self.spark, f"{self.append_dir}/log/{number:012}.json", json.dumps(entry)):
            raise ConcurrentLoad(f"load {number} of {self.append_dir} was logged by another writer")
        self.refresh()

    def _counts(self, name: str) -> Column:
        """Whether a row belongs to a logged load, or to this one, and no later load has replaced its run."""
        loads = [(entry.load, set(entry.runs)) for entry in self._entries] + [(self._load, self._runs)]
        counts = F.col("load").isin([load for load, _ in loads])
        if name not in BY_RUN:
            return counts
        later, replaced = set(), []
        for load, runs in reversed(loads):
            if runs & later:
                replaced.append((F.col("load") == load) & F.col("run_id").isin(sorted(runs & later)))
            later |= runs
        return reduce(lambda a, b: a & ~b, replaced, counts)

    def added(self, name: str) -> DataFrame:
        """The rows of table ``name`` beyond the base folder, with their run and the columns its folders are named by."""
        schema = schemas.FETCH_RESPONSES if name == "loaded_responses" else schemas.ALL_TABLES[name]
        kinds = {"collected_date": T.DateType(), "run_id": T.LongType(), "load": T.StringType()}
        filed = {*BY_RUN[name], "run_id", "load"} if name in BY_RUN else {"load"}
        schema = T.StructType([*schema.fields, *[T.StructField(c, kind) for c, kind in kinds.items()
                                                 if c in filed and c not in schema.fieldNames()]])
        if not exists(self.spark, self._path(name)):
            return empty(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self._path(name)).where(self._counts(name))

    def table(self, name: str) -> DataFrame:
        """Table ``name``: the base rows and the added ones, with its declared columns."""
        schema = schemas.ALL_TABLES[name]
        added = typed(self.added(name), schema)
        base = read_parquet(self.spark, table_path(self.base_dir, name)) if self.base_dir else None
        return added if base is None else typed(base, schema).unionByName(added)

    def newest_snapshots(self) -> DataFrame:
        """Snapshots among which all of the newest collection are: the newest date's of the base and of the loads."""
        dates = folder_values(self.spark, self._path("fare_snapshots"), "collected_date")
        added = typed(newest_rows(self.added("fare_snapshots"), dates), schemas.FARE_SNAPSHOTS)
        return newest_snapshots(self.spark, self.base_dir).unionByName(added) if self.base_dir else added

    def append(self, name: str, df: DataFrame) -> None:
        """Write rows that count, beside all others, from the next commit on."""
        schema = schemas.FETCH_RESPONSES if name == "loaded_responses" else schemas.ALL_TABLES[name]
        self._write(name, typed(df, schema), [])

    def replace_runs(self, name: str, df: DataFrame, runs: list[int]) -> None:
        """Write rows that, from the next commit on, take the place of all those of ``runs``."""
        self._runs.update(runs)
        self._write(name, df, BY_RUN[name])

    def _write(self, name: str, df: DataFrame, by: list[str]) -> None:
        (df.withColumn("load", F.lit(self._load)).write.mode("append").partitionBy(*by, "load").parquet(self._path(name)))

    def _path(self, name: str) -> str:
        return table_path(self.append_dir, name)

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` under the append folder and read it back (cuts the lineage)."""
        path = f"{self.append_dir}/_staging/{name}-{uuid.uuid4().hex}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)
