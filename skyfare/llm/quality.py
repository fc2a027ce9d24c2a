"""Quality rules as a short-circuit cascade.

A document is rejected by the first rule it fails, so the order of the rules
decides the cost, not the result.  Each rule's cost and share of rejections
are measured on a sample, and rules that reject most per second go first.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.llm.common import documents, stage
from skyfare.llm.text import ASCII_SPACE, pieces, windows

SAMPLE_ROWS = 2000
SYMBOLS = r"[#*$%&|<>]"

# True for texts to reject.  Rules read the text alone, so that a skipped rule costs nothing.
RULES: dict[str, Callable[[Column], Column]] = {
    "many symbols": lambda text: F.regexp_count(text, F.lit(SYMBOLS)) * 10 > F.regexp_count(text, F.lit(ASCII_SPACE)) + 1,
    "mostly capitals": lambda text: F.regexp_count(text, F.lit(r"\p{Lu}")) * 2 > F.length(text),
    "mostly digits": lambda text: F.regexp_count(text, F.lit("[0-9]")) * 2 > F.length(text),
    "mostly repeated lines": lambda text:
        F.size(F.array_distinct(F.split(text, "\n"))) * 2 < F.size(F.split(text, "\n")),
    "overlong words": lambda text: F.length(text) > 20 * (F.regexp_count(text, F.lit(ASCII_SPACE)) + 1),
}


def rule_order(texts: DataFrame, rules: dict[str, Callable[[Column], Column]] = RULES) -> list[str]:
    """Names of ``rules``, most rejections per second first, measured on ``texts(text)``."""
    gain = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = texts.agg(F.count_if(rule(F.col("text")))).first()[0]
        gain[name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=gain.get, reverse=True)


def passes(text: Column, order: list[str], rules: dict[str, Callable[[Column], Column]] = RULES) -> Column:
    """Whether ``text`` fails no rule; later rules are not evaluated once one fails."""
    verdict = None
    for name in order:
        verdict = (F if verdict is None else verdict).when(rules[name](text), F.lit(False))
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)`` per row of ``docs``.

    Words are what ASCII white space separates.  ``n_dup_lines`` counts lines
    with a word that equal an earlier line; ``n_repeat_words`` the words in
    runs of three that occur twice or more, the first time included.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
             .select("doc_id", "text", pieces(text, ASCII_SPACE).alias("words"),
                     F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines")))
    counted = split.select(
        "doc_id", "text", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows(F.col("words"), 3, F.xxhash64).alias("runs"))
    runs = F.sort_array(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    sorted_runs = counted.withColumn(
        "runs", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), runs))
    repeated = F.filter("runs", lambda x, i: (x["run"] == F.get("runs", i - 1)["run"])
                        | (x["run"] == F.get("runs", i + 1)["run"]))
    covered = F.flatten(F.transform(repeated, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))
    return sorted_runs.withColumn(
        "n_repeat_words", F.when(F.col("runs").isNull(), 0).otherwise(F.size(F.array_distinct(covered))).cast("long")
    ).drop("runs")


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The statistics of every row of ``docs`` with ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of under 50 words and texts of which more than
    half are repeated runs; all others are kept unless a rule rejects them.
    Null and empty texts have no words and fail.  Repeated rows are judged
    each, extra columns are ignored, and an empty table gives no rows.  The
    order of the rules is measured on ``SAMPLE_ROWS`` rows and changes no verdict.
    """
    sample = stage(docs.select(F.col(text_col).cast("string").alias("text")).limit(SAMPLE_ROWS), "quality-sample")
    order = rule_order(sample)
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    return (text_statistics(docs, id_col, text_col).withColumn("base_failed", failed)
            .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(passes(F.col("text"), order)))
            .drop("text"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality statistics and verdict for every row of the ``documents`` table."""
    return judge_quality(documents(spark, base_dir))
