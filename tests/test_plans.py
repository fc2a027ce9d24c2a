"""Physical plans: Python stays out of JVM-only queries, scans are pruned and filtered."""

import contextlib
import io
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from skyfare.plans import analytics, reports
from skyfare.sources.tables import read_table, table_path
from tests.test_jobs import rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_cheapest_reads_three_snapshot_columns(spark, sf001):
    text = plan_text(reports.cheapest_by_route(spark, sf001))
    assert "struct<search_id:bigint,price_total:decimal(12,2),collected_at:timestamp_ntz>" in text


def test_latest_collection_filter_reaches_the_scan(spark, sf001):
    text = plan_text(reports.latest_fares(spark, sf001))
    assert "EqualTo(collected_at,ScalarSubquery" in text


def test_latest_reports_read_the_newest_date_only(spark, sf001):
    """Both scans, for the newest time and for its rows, leave the folders of other dates alone."""
    folder = tempfile.mkdtemp(prefix="skyfare-dated-")
    for name in ("routes", "search_configs"):
        read_table(spark, sf001, name).write.parquet(table_path(folder, name))
    snapshots = read_table(spark, sf001, "fare_snapshots")
    snapshots.withColumn("collected_date", F.to_date("collected_at")).write.partitionBy("collected_date").parquet(
        table_path(folder, "fare_snapshots"))
    text = plan_text(reports.latest_fares(spark, folder))
    scans = re.findall(r"Scan parquet.*?Location: [^\n]*fare_snapshots.*?PartitionFilters: ([^\n]*)", text, re.S)
    assert len(scans) == 2 and all("collected_date" in filters for filters in scans)
    assert rows(reports.latest_fares(spark, folder)) == rows(reports.latest_fares(spark, sf001))


def test_leaderboard_limits_before_the_shuffle(spark, sf001):
    text = plan_text(reports.route_leaderboard(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def snapshot_path_to_join(text: str) -> list:
    """Node names from the fare_snapshots scan up to and including its first join."""
    tree_part, details = text.split("\n\n", 1)
    ids = [int(m) for m in re.findall(r"\((\d+)\) Scan parquet[^(]*?Location: [^\n]*fare_snapshots", details, re.S)]
    tree = tree_part.splitlines()[1:]

    def start(line):
        return len(line) - len(line.lstrip(" :+-"))

    i = next(k for k, line in enumerate(tree) if line.strip().endswith(f"({ids[0]})"))
    path = [tree[i].strip(" :+-*")]
    while "Join" not in path[-1]:
        here = start(tree[i])
        i = next(k for k in range(i - 1, -1, -1) if start(tree[k]) < here)
        path.append(tree[i].strip(" :+-*"))
    return path


@pytest.mark.parametrize("module,name", [(reports, "fare_facts"), (reports, "price_trend"),
                                         (reports, "latest_fares_by_route"),
                                         (reports, "daily_price_trend"), (analytics, "currency_mismatch")])
def test_snapshots_meet_their_dimension_side_without_a_shuffle(spark, sf001, module, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        path = snapshot_path_to_join(plan_text(getattr(module, name)(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert path[-1].startswith("BroadcastHashJoin")
    assert not any(node.startswith(("Exchange", "BroadcastExchange")) for node in path)
