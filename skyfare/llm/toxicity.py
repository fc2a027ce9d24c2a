"""Toxic passages by maximum-scoring segments of token log-odds.

Words are scored by how much likelier they are in toxic documents, with a
Dirichlet prior that keeps rare words from telling much.  A linear scan finds every
passage whose summed score cannot be raised by extending or cutting it.
Extreme-value statistics tell which sums a text of that length would not
reach by chance, and these add up to the document's score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from math import exp, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.llm.common import documents, read, stage
from skyfare.llm.languages import held_out

TRAINING_ROWS = 20_000    # labelled documents the word scores are learned from
PRIOR_SHARE = 0.1         # weight of the prior, as a share of all counted words
MIN_Z = 2.5
LEAST_COST = 1e-3         # of a word without a score of its own, so that passages end
SEARCH_SPACE = 0.1        # the K of extreme-value statistics for segment sums

WORD = re.compile(r"[^\W\d_]+")


def maximal_segments(scores: list[tuple[int, float]], between: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first, last, sum)`` of a sequence, in linear time.

    ``scores`` lists positions with positive scores in order; every other
    position scores ``between``, which is negative.
    """
    found: list[tuple[int, int, float, float, int]] = []     # first, last, sum before, sum after, link
    total, previous = 0.0, -1
    for at, score in scores:
        low = total + between * (at - previous - 1)
        total, previous, first = low + score, at, at
        link = len(found) - 1
        # The link of a segment leads to the next one to the left that starts lower.
        while link >= 0 and found[link][2] >= low:
            link = found[link][4]
        while link >= 0 and found[link][3] < total:
            first, _, low, _, before = found[link]
            del found[link:]
            link = before
        found.append((first, at, low, total, link))
    return [(first, last, high - low) for first, last, low, high, _ in found]


@dataclass(frozen=True)
class ToxicityModel:
    """How much likelier words are in toxic than in other documents, as log-odds, and the share of toxic documents.

    ``others`` is the score that all words without one of their own share.
    """

    scores: dict[str, float] = field(default_factory=dict)
    others: float = -1.0
    toxic_share: float = 0.1

    def judge(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """The text's score, and its significant passages as word positions ``(first, last, evidence)``.

        In text that is not toxic, ``exp(score)`` is 1 on average, as for any
        log-odds.  A segment sum of s then turns up by chance in about
        ``exp(-s)`` times as many places as the text has, however common the
        telling words are.
        """
        words = WORD.findall((text or "").lower())
        odds = log(self.toxic_share / (1 - self.toxic_share))
        passages = []
        if not self.scores.keys().isdisjoint(words):
            hits = [(i, self.scores[word]) for i, word in enumerate(words) if word in self.scores]
            chance = log(max(1.0, SEARCH_SPACE * len(words)))
            passages = [(first, last, total - chance) for first, last, total in maximal_segments(hits, self.others)
                        if total > chance]
        return 1 / (1 + exp(-min(50.0, odds + sum(p[2] for p in passages)))), passages


def learn_toxicity(labelled: DataFrame, text_col: str = "text", toxic_col: str = "toxic") -> ToxicityModel:
    """Word scores from texts labelled 0 or 1.

    A word counts once for each pair of neighbours it has, so that copies of
    one document do not make its words telling.  A word has log-odds of its
    own when they exceed ``MIN_Z`` standard deviations; all others are taken
    as one word, whose log-odds come from what they add up to.
    """
    schema = pa.schema([("word", pa.string()), ("context", pa.int64()), ("toxic", pa.int32())])

    def run(batches):
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                words = WORD.findall((text.as_py() or "").lower())
                if words:
                    around = [hash_of(a, b) for a, b in zip(["", *words], [*words[1:], ""])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(words), pa.array(around, pa.int64()), pa.array([toxic] * len(words), pa.int32())], schema=schema)

    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(toxic_col).cast("int").alias("toxic"))
    counts = stage(rows.where("toxic IN (0, 1)").mapInArrow(run, "word string, context long, toxic int").distinct()
                   .groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("y1"), F.count_if(F.col("toxic") == 0).alias("y0")),
                   "toxicity-words")
    n1, n0 = counts.agg(F.sum("y1"), F.sum("y0")).first()
    documents_seen, share = rows.where("toxic IN (0, 1)").agg(F.count("*"), F.avg("toxic")).first()
    if not n1 or not n0:
        return ToxicityModel()
    prior = (F.col("y1") + F.col("y0")) * PRIOR_SHARE
    total = (n1 + n0) * PRIOR_SHARE
    a, b = F.col("y1") + prior, F.col("y0") + prior
    score = F.log(a / (n1 + total)) - F.log(b / (n0 + total))
    telling = (counts.select("word", score.alias("score"), (score / F.sqrt(1 / a + 1 / b)).alias("z"),
                             (a / (n1 + total)).alias("toxic"), (b / (n0 + total)).alias("clean")).where(F.col("z") >= MIN_Z).collect())
    toxic, clean = (min(sum(row[name] for row in telling), 0.99) for name in ("toxic", "clean"))
    return ToxicityModel({row.word: row.score for row in telling}, min(log((1 - toxic) / (1 - clean)), -LEAST_COST),
                         min(0.5, max(1 / (documents_seen + 2), share)))


def hash_of(*words: str) -> int:
    """A signed 64-bit hash of some words."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(" ".join(words))).astype(np.int64))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score, passages)`` for every row of ``docs``.

    ``passages`` lists the significant ones as ``(first, last, evidence)`` in
    word positions.  Texts without any, null and empty ones included, score
    the share of toxic documents in the training rows.  Repeated rows are
    scored each, extra columns are ignored, and an empty table gives no rows.
    """
    passages = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("evidence", pa.float64())]))
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("passages", passages)])

    def run(batches):
        for batch in batches:
            found = [model.judge(text.as_py()) for text in batch.column(1)]
            spans = [[dict(zip(("first", "last", "evidence"), p)) for p in f] for _, f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s for s, _ in found], pa.float64()), pa.array(spans, passages)], schema=schema)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, "doc_id long, score double, passages array<struct<first:int,last:int,evidence:double>>")


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(text, toxic)`` of up to ``TRAINING_ROWS`` labelled documents, chosen by hash, none of them held out."""
    chosen = (labels.where(F.col("toxic").isNotNull() & ~held_out(labels, 3, 1)).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(TRAINING_ROWS))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every row of the ``documents`` table, learned from two thirds of the ``labels`` table."""
    docs = documents(spark, base_dir)
    model = learn_toxicity(training_rows(docs, read(spark, base_dir, "labels")))
    found = score_toxicity(docs, model)
    return found.select("doc_id", held_out(found, 3, 1).alias("held_out"), "score",
                        (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages")
