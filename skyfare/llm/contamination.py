"""Documents that contain items of a benchmark.

Containment, not similarity, is what matters: a short item can lie whole in a
very long document.  Items are partitioned by size, and each is represented
by its smallest shingle hashes, a bottom-k MinHash sketch.  The size of the
partition sets k so that a document holding the required share of an item
must hold an entry of its sketch.  Documents with such an entry are candidates, and the
shared shingles themselves are counted to decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.llm.common import documents, read, small_side, stage
from skyfare.llm.text import pieces, windows

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8


def _words(rows: DataFrame, id_col: str, text_col: str, name: str) -> DataFrame:
    return rows.select(F.col(id_col).alias(name), pieces(F.lower(F.col(text_col).cast("string")), r"[^\p{L}\p{N}]+").alias("words"))


def _shingle(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def benchmark_sketches(items: DataFrame, min_containment: float) -> DataFrame:
    """``(item_id, hash)``: the sketch entries of ``items(item_id, hashes)``."""
    # A text that holds the share t of n shingles lacks at most (1 - t) * n of them.
    bound = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("hashes"))))
    entries = F.floor(bound * (1 - min_containment) + 1e-9).cast("int") + 1
    return items.where(F.size("hashes") > 0).select(
        "item_id", F.explode(F.slice(F.sort_array("hashes"), F.lit(1), entries)).alias("hash"))


def find_contained(docs: DataFrame, items: DataFrame, min_containment: float = MIN_CONTAINMENT,
                   shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(doc_id, item_id, n_shared, n_item, containment)`` for every item mostly contained in a document.

    Texts are compared as runs of ``shingle_words`` words, ignoring case and
    punctuation; a pair is returned when the document has at least
    ``min_containment`` of the item's distinct runs.  Items with fewer words
    than a run identify no passage and are never found.  Null and empty texts
    match nothing.  Rows that share a ``doc_id`` or ``item_id`` count as one
    text, rows without one are left out, and extra columns are ignored.
    """
    item_words = _words(items, item_id_col, item_text_col, "item_id").where("item_id IS NOT NULL")
    runs = stage(item_words.select("item_id", F.explode(windows(F.col("words"), shingle_words, _shingle)).alias("run"))
                 .distinct(), "benchmark-runs")
    hashes = runs.groupBy("item_id").agg(F.collect_list(F.xxhash64("run")).alias("hashes"))
    sketches = small_side(stage(benchmark_sketches(hashes, min_containment), "benchmark-sketches"))

    doc_words = _words(docs, id_col, text_col, "doc_id").where("doc_id IS NOT NULL")
    doc_runs = windows(F.col("words"), shingle_words, _shingle)
    met = (doc_words.select("doc_id", F.explode(F.transform(doc_runs, lambda run: F.xxhash64(run))).alias("hash"))
           .join(sketches, "hash").select("doc_id").distinct())
    candidates = small_side(stage(met, "contamination-candidates"))
    sizes = runs.groupBy("item_id").agg(F.count("*").alias("n_item"))
    return (doc_words.join(candidates, "doc_id", "left_semi")
            .select("doc_id", F.explode(F.array_distinct(doc_runs)).alias("run"))
            .join(small_side(runs), "run")
            .groupBy("doc_id", "item_id").agg(F.count_distinct("run").alias("n_shared"))
            .join(small_side(sizes), "item_id")
            .where(F.col("n_shared") >= F.col("n_item") * min_containment - 1e-9)
            .select("doc_id", "item_id", "n_shared", "n_item", (F.col("n_shared") / F.col("n_item")).alias("containment")))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain an item; those without an id stay."""
    return docs.join(find_contained(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table."""
    return find_contained(documents(spark, base_dir), read(spark, base_dir, "benchmark"))
