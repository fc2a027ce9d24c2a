"""The features that the buy-or-wait model learns from, on a made-up fare history."""

from pyspark.sql import functions as F

from skyfare import schemas
from skyfare.operators import model
from skyfare.sources.tables import typed


def test_a_longer_history_is_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(model, "SNAPSHOTS_PER_TASK", 20, raising=False)
    routes = spark.sql("SELECT 1 AS route_id, 'AAA' AS origin_iata, 'BBB' AS destination_iata, true AS is_active")
    configs = spark.range(60).selectExpr("id AS search_id", "1 AS route_id", "DATE'2030-03-01' AS departure_date", "1 AS adults",
                                         "'ECONOMY' AS cabin", "'GBP' AS currency", "false AS non_stop")
    history = spark.range(600).selectExpr("id AS snapshot_id", "id % 60 AS search_id", "100 - id DIV 60 AS price_total",
                                          "TIMESTAMP_NTZ'2030-01-01 00:00:00' + make_dt_interval(CAST(id DIV 60 AS INT)) AS collected_at")
    features = model.collection_features(typed(history, schemas.FARE_SNAPSHOTS), configs, routes)
    assert features.groupBy("label").count().orderBy("label").collect() == [(None, 60), (1.0, 540)]
    tasks = features.groupBy(F.spark_partition_id().alias("task")).count()
    assert tasks.count() > int(spark.conf.get("spark.sql.shuffle.partitions"))
