"""Jobs over the raw inputs: fetched responses and the offer archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfare.operators import offers as O
from skyfare.session import new_run_dir
from skyfare.sources.tables import Tables


def _responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).fetch_responses


def _archive(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).raw_offer_files


def normalize_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.normalize_offers(_responses(spark, base_dir))


def offer_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write dropped offers and unreadable bodies to a quarantine table and return it."""
    out = f"{new_run_dir(spark, 'offer_rejects')}/quarantine"
    O.offer_rejects(_responses(spark, base_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def offers_per_request(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.offers_per_request(_responses(spark, base_dir))


def response_error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.response_error_summary(_responses(spark, base_dir))


def layover_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.layover_airports(_responses(spark, base_dir))


def _require_json_files(files: DataFrame) -> None:
    if files.isEmpty():
        raise FileNotFoundError("no archive file name ends in '.json'")


def raw_archive_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _archive(spark, base_dir)
    _require_json_files(O.archive_files(raw))
    return O.raw_archive_scan(raw)


def replay_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.replay_archive(_archive(spark, base_dir))


def replay_latest_file(spark: SparkSession, base_dir: str, collected_at: str = "2026-04-05 00:00:00") -> DataFrame:
    raw = _archive(spark, base_dir)
    _require_json_files(O.archive_files(raw))
    return O.replay_latest_file(raw, collected_at)


def archive_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.archive_integrity(_archive(spark, base_dir))
