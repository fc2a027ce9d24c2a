"""The languages of a text and their shares, by expectation-maximisation.

A model holds how often each character trigram occurs in each language.  A
text is cut into short stretches, each in one language with a likelihood
from its trigrams; the mixture of languages that best explains all stretches
gives their shares.  A language joins the set only if it raises the
likelihood by more than a penalty.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.llm.common import documents

UNKNOWN = "und"
GRAMS = 1 << 15          # trigrams are hashed to this many numbers
STRETCH = 60             # trigrams per stretch
_STEPS = 50
_CHUNK = 1 << 20         # characters of a long text that are worked on at a time


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def trigrams(text: str) -> np.ndarray:
    """Hashed trigrams of ``text`` in lower case, with everything between words as one space; none without a letter."""
    parts = []
    for start in range(0, len(text), _CHUNK):
        part = text[start:start + _CHUNK + 2].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4")
        letter = _letters()[codes]
        if not letter.any():
            continue
        codes = np.where(letter, codes, 32)
        codes = np.concatenate([[32], codes[letter | np.append(True, letter[:-1])], [32]]).astype(np.uint32)
        mixed = (codes[:-2] * np.uint32(961748927) + codes[1:-1] * np.uint32(982451653) + codes[2:] * np.uint32(899809343))
        parts.append(mixed >> np.uint32(32 - GRAMS.bit_length() + 1))
    return np.concatenate(parts) if parts else np.empty(0, np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of every hashed trigram (rows) in every language (columns)."""

    languages: tuple[str, ...]
    log_p: np.ndarray

    def shares(self, text: str | None) -> dict[str, float]:
        """Languages of ``text`` with their shares, largest first; empty if it has no letter."""
        grams = trigrams(text or "")
        if not len(grams) or not self.languages:
            return {}
        fit = np.add.reduceat(self.log_p[grams], np.arange(0, len(grams), STRETCH), axis=0)
        best = fit.argmax(axis=1)
        if (best == best[0]).all():       # no mixture explains any stretch better
            return {self.languages[best[0]]: 1.0}
        order = np.argsort(-_mixture(fit)[0], kind="stable")
        chosen, score = None, -np.inf
        for n in range(1, len(order) + 1):
            weights, likelihood = _mixture(fit[:, order[:n]])
            penalised = likelihood - n * (np.log(len(fit)) + 3)
            if penalised <= score:
                break
            chosen, score = weights, penalised
        found = {self.languages[i]: float(w) for i, w in zip(order, chosen)}
        return dict(sorted(found.items(), key=lambda x: (-x[1], x[0])))


def _mixture(fit: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of the columns under which the rows of log-likelihoods ``fit`` are likeliest, and that log-likelihood."""
    best = fit.max(axis=1, keepdims=True)
    p = np.exp(fit - best)
    weights = np.full(p.shape[1], 1 / p.shape[1])
    for _ in range(_STEPS):
        joint = p * weights
        updated = (joint / joint.sum(axis=1, keepdims=True)).mean(axis=0)
        done = np.abs(updated - weights).max() < 1e-3
        weights = updated
        if done:
            break
    return weights, float(np.log(p @ weights).sum() + best.sum())


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count trigrams over all rows of ``labelled`` with a language.

    What reaches the driver is one number per trigram and language, however
    many rows there are.
    """
    schema = pa.schema([("lang", pa.string()), ("gram", pa.int32()), ("n", pa.int64())])

    def run(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                counts = np.bincount(trigrams(text.as_py() or ""), minlength=GRAMS)
                totals[lang] = totals[lang] + counts if lang in totals else counts
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(counts[seen])], schema=schema)

    counts = (labelled.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
              .where("lang IS NOT NULL").mapInArrow(run, "lang string, gram int, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.full((GRAMS, len(languages)), 0.5)
    for i, lang in enumerate(languages):
        rows = counts[counts["lang"] == lang]
        table[rows["gram"].to_numpy(), i] += rows["n"].to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, languages, lang_pred, score)`` for every row of ``docs``.

    ``languages`` maps each language found to its share of the text,
    ``lang_pred`` is the one with the largest share and ``score`` that share.
    Texts that are null or have no letter are ``und`` with score 0, as all
    texts are under a model without languages.  Equal shares go to the first
    name.  Repeated rows are judged each, extra columns are ignored, and an
    empty table gives no rows.
    """
    languages = pa.map_(pa.string(), pa.float64())
    schema = pa.schema([("doc_id", pa.int64()), ("languages", languages), ("lang_pred", pa.string()), ("score", pa.float64())])

    def run(batches):
        for batch in batches:
            found = [model.shares(text.as_py()) for text in batch.column(1)]
            best = [next(iter(f.items()), (UNKNOWN, 0.0)) for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([list(f.items()) for f in found], languages),
                 pa.array([lang for lang, _ in best], pa.string()), pa.array([min(1.0, s) for _, s in best], pa.float64())], schema=schema)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, "doc_id long, languages map<string,double>, lang_pred string, score double")


def held_out(docs: DataFrame, parts: int, part: int):
    """Whether a document belongs to the ``part``-th of ``parts`` groups kept out of training, by its id's CRC-32."""
    return F.crc32(F.coalesce(docs["doc_id"].cast("string"), F.lit("")).cast("binary")) % parts == part


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without those in which no language can be identified, and with ``lang`` naming the one found in the others.

    Null texts and texts without a letter go.  The model is learned from the
    rows of ``docs`` that name their language.  If none does, every text with
    a letter stays as it is.
    """
    model = learn_languages(docs.where(~held_out(docs, 5, 0)))

    def run(batches):
        for batch in batches:
            names = batch.schema.names
            texts = [text.as_py() for text in batch.column(names.index("text"))]
            if model.languages:
                found = [next(iter(model.shares(text)), None) for text in texts]
                batch = batch.set_column(names.index("lang"), batch.schema.field("lang"), pa.array(found, pa.string()))
                keep = [lang is not None for lang in found]
            else:
                keep = [len(trigrams(text or "")) > 0 for text in texts]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Languages of the ``documents`` table, learned from four fifths of its labelled rows."""
    docs = documents(spark, base_dir)
    out = held_out(docs, 5, 0)
    model = learn_languages(docs.where(~out))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out(found, 5, 0).alias("held_out"), "lang_pred", "score", "languages")
