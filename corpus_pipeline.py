"""Turn a documents table into packed training sequences, one written table per stage.

Every stage reads what the one before it wrote, so a lost executor or a
restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfare.llm import contamination, languages, lines, packing, simhash
from skyfare.llm.common import documents, read, stage


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be identified; the others get the language found as ``lang``."""
    return languages.keep_identified(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 or more words, and recurring lines, that an earlier document has."""
    return lines.deduplicate_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with near-equal fingerprints."""
    return simhash.keep_one_per_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table."""
    return contamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs, end_id=1)


STAGES = [
    ("identify_language", identify_language),
    ("deduplicate_lines", deduplicate_lines),
    ("drop_near_duplicates", drop_near_duplicates),
    ("decontaminate", decontaminate),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``; returns the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
