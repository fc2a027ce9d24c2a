"""Streams fed in several batches, out of order and with a restart, end where the batch queries do."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from skyfare.operators import offers as O
from skyfare.operators import reports as R
from skyfare.plans import raw, reports, streams
from skyfare.sources.tables import Tables
from skyfare.streaming import jobs as S
from skyfare.streaming.sources import table_stream
from tests.test_jobs import rows


def stream_dirs():
    root = tempfile.mkdtemp(prefix="skyfare-stream-")
    return f"{root}/out", f"{root}/checkpoint"


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return Tables(spark, sf001)


def run_twice(spark, df, name, start):
    """Run a stream over the first half of the files, then restart it with all files present."""
    folder = tempfile.mkdtemp(prefix=f"skyfare-{name}-")
    landing = f"{folder}/landing"
    os.makedirs(landing)
    marked = df.withColumn("_k", (F.rand(11) * 4).cast("int"))
    staging = f"{folder}/staging"
    for k in range(4):
        marked.filter(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(f"{staging}/b{k}")
    moves = []
    for k in range(4):
        part = [f for f in os.listdir(f"{staging}/b{k}") if f.endswith(".parquet")][0]
        moves.append((f"{staging}/b{k}/{part}", f"{landing}/b{k}.parquet"))
    out, ckpt = stream_dirs()
    for src, dst in moves[:2]:
        os.link(src, dst)
    start(table_stream(spark, landing, name, max_files_per_trigger=1), out, ckpt)
    for src, dst in moves[2:]:
        os.link(src, dst)
    start(table_stream(spark, landing, name, max_files_per_trigger=1), out, ckpt)
    start(table_stream(spark, landing, name, max_files_per_trigger=1), out, ckpt)
    return out


def test_incremental_normalize_equals_batch(spark, tables):
    responses = tables.fetch_responses
    out = run_twice(spark, responses, "fetch_responses", S.incremental_normalize)
    assert rows(spark.read.parquet(out)) == rows(O.normalize_offers(responses))


def test_incremental_replay_equals_batch(spark, tables):
    files = tables.raw_offer_files
    out = run_twice(spark, files, "raw_offer_files", S.incremental_replay)
    assert rows(spark.read.parquet(out)) == rows(O.replay_archive(files))


def test_streaming_cheapest_equals_batch(spark, tables):
    def start(stream, out, ckpt):
        return S.streaming_cheapest(stream, tables.search_configs, tables.routes, out, ckpt)
    out = run_twice(spark, tables.fare_snapshots, "fare_snapshots", start)
    want = R.cheapest_by_route(tables.fare_snapshots, tables.search_configs, tables.routes)
    assert rows(spark.read.parquet(out)) == rows(want)


@pytest.mark.parametrize("stream, batch", [
    (streams.incremental_normalize, raw.normalize_offers),
    (streams.incremental_replay, raw.replay_archive),
    (streams.streaming_cheapest, reports.cheapest_by_route),
])
def test_stream_jobs_with_default_steps_equal_batch_jobs(spark, sf0001, stream, batch):
    assert rows(stream(spark, sf0001)) == rows(batch(spark, sf0001))
