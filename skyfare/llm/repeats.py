"""Byte strings that occur more than once in a corpus, and their removal.

Every stretch of ``length`` bytes has an anchor: the 64-byte gram in it with
the least hash, which equal stretches share.  Neighbouring stretches mostly
have the same anchor and are handled together, as one interval.  Intervals
are merged over all documents by anchor and refined in rounds: where the
whole of an interval is found twice, all its stretches are repeated; where
contents differ behind a common part, the interval is cut into shorter ones;
where nothing is common, it is settled.  Rounds go from whole intervals over
16 stretches down to single ones, so most text is settled at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.llm.common import documents, stage

MIN_BYTES = 400
GRAM = 64
STEPS = (16, 1)          # stretches per interval in the rounds after the first
_CHUNK = 1 << 22         # starts of a long text that are worked on at a time

_INTERVAL_DDL = "id long, version long, at long, first long, last long, common long, whole long"
_INTERVALS = pa.schema([(c.split()[0], pa.int64()) for c in _INTERVAL_DDL.split(", ")])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def gram_hashes(data: bytes) -> np.ndarray:
    """A hash of each 64 bytes in a row of ``data``, from the hashes of their halves."""
    n = len(data) - 7
    hashes = np.empty(n, np.uint64)
    for shift in range(min(8, n)):
        part = hashes[shift::8]
        part[:] = np.frombuffer(data, "<u8", len(part), shift)
    hashes = _mix(hashes)
    for size in (8, 16, 32):
        hashes = _mix(hashes[:-size] * np.uint64(0xD6E8FEB86659FD93) + hashes[size:])
    return hashes


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of each ``width`` values in a row, from running minima within blocks."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n - width + 1], before[width - 1:n])


def anchored_intervals(data: bytes, length: int):
    """``(at, first, last, anchor hash)``: runs of stretch starts, first to last, that share the anchor at ``at``."""
    held = None
    for low in range(0, len(data) - length + 1, _CHUNK):
        hashes = gram_hashes(data[low:low + _CHUNK + length - 1])
        # The first of equal hashes wins, as positions fill the lower half.
        ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
        at = (_window_minima(ranked, length - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        last = np.append(first[1:], len(at)) - 1
        anchors = at[first]
        for found in zip((anchors + low).tolist(), (first + low).tolist(), (last + low).tolist(),
                         hashes[anchors].view(np.int64).tolist()):
            if held and held[0] == found[0]:      # goes on from the chunk before
                held = held[0], held[1], found[2], held[3]
                continue
            if held:
                yield held
            held = found
    if held:
        yield held


def _hash(data: bytes, seed: int = 0) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(data, seed)).astype(np.int64))


def _batches(rows, schema: pa.Schema, size: int = 20_000):
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _first_intervals(texts: DataFrame, length: int) -> DataFrame:
    def rows(batches):
        for batch in batches:
            for doc_id, version, data in zip(*[c.to_pylist() for c in batch.columns]):
                for at, first, last, anchor in anchored_intervals(data, length):
                    yield doc_id, version, at, first, last, anchor, _hash(data[first:last + length])

    return (texts.where(F.octet_length("data") >= length).select("id", "version", "data")
            .mapInArrow(lambda b: _batches(rows(b), _INTERVALS), _INTERVAL_DDL)
            .withColumn("settled", F.lit(False)))


def _contexts(texts: DataFrame, intervals: DataFrame, length: int) -> DataFrame:
    """The bytes around each of ``intervals``, with some to spare for the longest step."""
    ddl = "id long, version long, at long, first long, last long, anchor long, settled boolean, base long, data binary"
    schema = pa.schema([*[(c, pa.int64()) for c in ("id", "version", "at", "first", "last", "anchor")],
                        ("settled", pa.bool_()), ("base", pa.int64()), ("data", pa.binary())])
    spare = max(STEPS) - 1

    def rows(batches):
        for batch in batches:
            for doc_id, version, data, found in zip(*[c.to_pylist() for c in batch.columns]):
                for x in found:
                    base = max(0, x["first"] - spare)
                    yield (doc_id, version, x["at"], x["first"], x["last"], x["common"], x["settled"], base,
                           data[base:x["last"] + length + spare])

    per_text = intervals.groupBy("id", "version").agg(
        F.collect_list(F.struct("at", "first", "last", "common", "settled")).alias("found"))
    return _on_text(texts, per_text, "inner").select("id", "version", "data", "found").mapInArrow(
        lambda b: _batches(rows(b), schema, 1000), ddl)


def _on_text(texts: DataFrame, found: DataFrame, how: str) -> DataFrame:
    found = found.withColumnsRenamed({"id": "found_id", "version": "found_version"})
    return texts.join(found, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("version") == F.col("found_version")), how)


def _shorter_intervals(contexts: DataFrame, step: int, length: int) -> DataFrame:
    """Cut intervals into ones of up to ``step`` starts, at equal distances from their anchors."""
    schema = _INTERVALS.append(pa.field("settled", pa.bool_()))

    def rows(batches):
        for batch in batches:
            for doc_id, version, at, first, last, anchor, settled, base, data in zip(*[c.to_pylist() for c in batch.columns]):
                for distance in range((at - last) // step, (at - first) // step + 1):
                    high = at - distance * step
                    low = high - step + 1
                    common = _hash(data[high - base:low + length - base], (anchor ^ distance) & (2 ** 64 - 1))
                    if low >= base and high + length <= base + len(data):
                        whole = _hash(data[low - base:high + length - base])
                    else:       # runs over an end of the text, so no other can equal it
                        whole = _hash(f"{doc_id} {version} {low}".encode(), 1)
                    yield doc_id, version, at, max(first, low), min(last, high), common, whole, settled

    return contexts.select("id", "version", "at", "first", "last", "anchor", "settled", "base", "data").mapInArrow(
        lambda b: _batches(rows(b), schema), _INTERVAL_DDL + ", settled boolean")


def _merge(intervals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Intervals whose whole content is repeated, and one of each content to refine further.

    Only contents that share their common part with another one, and are not
    all settled, have to be refined.
    """
    contents = stage(intervals.groupBy("common", "whole").agg(
        F.count("*").alias("n"), F.bool_or("settled").alias("settled"),
        F.min(F.struct("id", "version", "at", "first", "last")).alias("place")), "repeats-contents")
    repeated = (intervals.where("NOT settled")
                .join(contents.where("n > 1").select("common", "whole"), ["common", "whole"], "left_semi")
                .select("id", "version", "first", "last"))
    settled = F.col("settled") | (F.col("n") > 1)
    mixed = (contents.groupBy("common").agg(F.count("*").alias("contents"), F.bool_and(settled).alias("all_settled"))
             .where("contents > 1 AND NOT all_settled").select("common"))
    return repeated, contents.join(mixed, "common").select("place.*", "common", settled.alias("settled"))


def remove_repeats(docs: DataFrame, length: int = MIN_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, kept, n_removed, n_spans)`` for every row of ``docs``.

    ``kept`` is the text's UTF-8 bytes without those covered by any
    ``length`` bytes that also start elsewhere, in the same text or another;
    overlapping places count.  ``n_spans`` is the number of runs removed.  A
    null text is empty.  Repeated rows repeat each other's text, so both lose
    it.  Extra columns are ignored; an empty table gives no rows.
    """
    if length < GRAM:
        raise ValueError(f"length must be at least {GRAM}")
    data = F.encode(F.coalesce(F.col(text_col).cast("string"), F.lit("")), "UTF-8")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), data.alias("data")).withColumn("version", F.xxhash64("data"))

    repeated, mixed = _merge(stage(_first_intervals(texts, length), "repeats"))
    found = [repeated]
    contexts = stage(_contexts(texts, mixed, length), "repeats-contexts")
    refined = contexts
    for step in STEPS:
        repeated, mixed = _merge(stage(_shorter_intervals(refined, step, length), "repeats"))
        found.append(repeated)
        narrowed = mixed.select("id", "version", "at", "first", "last", "settled").alias("m")
        refined = contexts.alias("c").join(narrowed, F.expr("c.id <=> m.id AND c.version = m.version AND c.at = m.at")) \
            .select("c.id", "c.version", "c.at", "m.first", "m.last", "c.anchor", "m.settled", "c.base", "c.data")

    spans = found[0].union(found[1]).union(found[2]).groupBy("id", "version").agg(
        F.collect_set(F.struct("first", "last")).alias("spans"))
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.binary()),
                        ("n_removed", pa.int64()), ("n_spans", pa.int64())])

    def cut(batches):
        for batch in batches:
            for doc_id, data, spans in zip(*[c.to_pylist() for c in batch.columns]):
                kept, end, runs = [], 0, 0
                for first, last in sorted((s["first"], s["last"] + length) for s in spans or ()):
                    if first > end or not runs:
                        kept.append(data[end:first])
                        runs += 1
                    end = max(end, last)
                kept = b"".join([*kept, data[end:]])
                yield doc_id, len(data), kept, len(data) - len(kept), runs

    return _on_text(texts, spans, "left").select("id", "data", "spans").mapInArrow(
        lambda b: _batches(cut(b), schema, 500), "doc_id long, n_bytes long, kept binary, n_removed long, n_spans long")


def repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``documents`` table without repeated strings of 400 bytes: what went, and a digest of what stays."""
    return remove_repeats(documents(spark, base_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
