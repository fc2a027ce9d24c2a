"""Buy-or-wait: will a search's lowest fare fall before departure?

Training rows are (search, collection) pairs from the fare history, not
individual fares, so the model's input grows with the number of runs and
searches rather than offers.  A row's label is whether any later
collection of the same search, before its departure date, saw a strictly
lower minimum price; while a search has neither fallen nor departed, the
answer is unknown and the row has no label.  Features describe where the price stands:
days to departure, change since the previous collection, the price against
the search's running mean and minimum, offers seen, departure weekday and
the search settings.  The split is by time: training rows were collected,
and their searches departed, before the held-out collections began, so the
reported quality is measured on data the model never saw.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfare.operators.facts import search_dims
from skyfare.operators.history import iso_weekday

NUMERIC = ["days_before", "change_pct", "vs_mean", "vs_min", "offers", "collections", "adults_f", "non_stop_f"]
CATEGORICAL = ["cabin", "weekday_s"]
SNAPSHOTS_PER_TASK = 500_000      # sorting their collections takes some 200 MB


def _by_search(fare_snapshots: DataFrame) -> DataFrame:
    """Priced snapshots with each search's rows together, over more tasks the longer the history is.

    A number of tasks that stays the same would need memory in proportion to
    the history.  The count reads no column.
    """
    usual = int(fare_snapshots.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(usual, math.ceil(fare_snapshots.count() / SNAPSHOTS_PER_TASK))
    return (fare_snapshots.filter(F.col("price_total").isNotNull()).select("search_id", "collected_at", "price_total")
            .repartition(tasks, "search_id"))


def collection_features(fare_snapshots: DataFrame, search_configs: DataFrame, routes: DataFrame) -> DataFrame:
    """One row per (search, collection) before departure, with features and the fall label."""
    per_run = (_by_search(fare_snapshots).groupBy("search_id", "collected_at")
               .agg(F.min("price_total").cast("double").alias("p"), F.count(F.lit(1)).alias("offers")))
    rows = per_run.join(search_dims(search_configs, routes), "search_id").withColumn(
        "days_before", F.datediff("departure_date", F.to_date("collected_at")))
    rows = rows.filter(F.col("days_before") >= 0)
    w = Window.partitionBy("search_id").orderBy("collected_at")
    past = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # From the last collection backwards, so that each row extends a running minimum.
    future = Window.partitionBy("search_id").orderBy(F.desc("collected_at")).rowsBetween(Window.unboundedPreceding, -1)
    newest = F.to_date(fare_snapshots.agg(F.max("collected_at")).scalar())
    rows = (rows
            .withColumn("prev_p", F.lag("p").over(w))
            .withColumn("change_pct", F.coalesce(F.try_divide(F.col("p") - F.col("prev_p"), F.col("prev_p")), F.lit(0.0)))
            .withColumn("vs_mean", F.try_divide(F.col("p"), F.avg("p").over(past)) - 1)
            .withColumn("vs_min", F.try_divide(F.col("p"), F.min("p").over(past)) - 1)
            .withColumn("collections", F.count(F.lit(1)).over(past).cast("double"))
            .withColumn("future_min", F.min("p").over(future))
            .withColumn("departed", F.col("departure_date") < newest)
            .withColumn("label", F.when(F.col("future_min") < F.col("p"), 1.0).when(F.col("departed"), 0.0))
            .withColumn("is_current", F.col("future_min").isNull() & ~F.col("departed"))
            .withColumn("adults_f", F.col("adults").cast("double"))
            .withColumn("non_stop_f", F.col("non_stop").cast("double"))
            .withColumn("weekday_s", iso_weekday("departure_date").cast("string"))
            .withColumn("offers", F.col("offers").cast("double"))
            .withColumn("days_before", F.col("days_before").cast("double")))
    return rows.na.fill(0.0, subset=["vs_mean", "vs_min", "change_pct"])


def pipeline() -> Pipeline:
    """Index and one-hot the settings, assemble, and fit a regularized logistic regression.

    The regression standardizes features itself, so no scaling pass is needed,
    and one indexer fits both categorical columns in a single pass.
    """
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_i" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_v" for c in CATEGORICAL], outputCol="features",
                                handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def time_split(labelled: DataFrame, holdout: float = 0.2):
    """Hold out the latest ``holdout`` share by time; train on searches that had departed by then."""
    cut = next(iter(labelled.approxQuantile("t", [1 - holdout], 0.001)), 0.0)
    departure = F.unix_micros(F.col("departure_date").cast("timestamp"))
    return labelled.filter(departure < cut), labelled.filter(F.col("t") >= cut)


def buy_or_wait(fare_snapshots: DataFrame, search_configs: DataFrame, routes: DataFrame, work_dir: str) -> DataFrame:
    """Score the latest collection of every search yet to depart: probability its fare falls, and buy or wait.

    The features are written once under ``work_dir`` (a shared folder), so
    training, evaluation and scoring read them instead of recomputing the
    history windows.  The held-out area under the ROC curve is returned with
    every row.  A history too short to show both outcomes trains no model:
    every search then gets the known share of falls, and the area is 0.5.
    """
    spark = fare_snapshots.sparkSession
    collection_features(fare_snapshots, search_configs, routes).withColumn(
        "t", F.unix_micros(F.col("collected_at").cast("timestamp")).cast("double")
    ).write.mode("overwrite").parquet(f"{work_dir}/features")
    feats = spark.read.parquet(f"{work_dir}/features")
    labelled = feats.filter(F.col("label").isNotNull())
    train, test = time_split(labelled)
    current = feats.filter("is_current")
    if train.select("label").distinct().count() == 2:
        model = pipeline().fit(train)
        auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(test))
        current = model.transform(current).withColumn("p_fall", vector_to_array("probability")[1])
    else:
        auc = 0.5
        current = current.withColumn("p_fall", F.lit(labelled.agg(F.coalesce(F.avg("label"), F.lit(0.5))).first()[0]))
    scored = current.select(
        "search_id", "origin_iata", "destination_iata", "departure_date", "currency", "cabin", "collected_at",
        F.col("p").cast("decimal(12,2)").alias("min_price"), F.col("days_before").cast("int").alias("days_before"),
        "p_fall", F.when(F.col("p_fall") > 0.5, "wait").otherwise("buy").alias("decision"),
        F.lit(auc).alias("holdout_auc"))
    return scored
