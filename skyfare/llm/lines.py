"""Remove passages and recurring lines that an earlier document already has.

Passages are found by winnowing over words: every window of ``min_words``
words is filed under the least hash among the runs of half as many words in
it.  Equal windows have equal least hashes, wherever they begin in a line, so
a repeated passage has a least hash that two places share.  Only these are
counted over all documents.  A second look at the texts then compares the
windows filed under shared hashes, which extends each match both ways, to the
word.

Headers, footers and licence lines are shorter than any passage.  They are
told by the number of different texts that have the same line.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.llm.common import documents, small_side, stage
from skyfare.llm.text import ASCII_SPACE, pieces

MIN_WORDS = 50
MIN_TEXTS = 3              # two texts may share a short line by chance
SLICE_BYTES = 1 << 19      # text looked at at once, unless one text is longer: some 50 MB of numbers
FILTER_BITS = 1 << 30      # of the filter for shared hashes at most: 128 MB
BITS_PER_PRINT = 64        # of the filter, while there are few: one hash in 64 passes by chance

_NO_ID = -1 << 63          # rows without an id come before all others

_BASE = 0x9E3779B97F4A7C15
_WORD = re.compile("[^\x20\t-\r]+")
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base modulo 2^64, and their inverses."""
    return tuple(np.cumprod(np.array([1] + [b] * (size - 1), np.uint64), dtype=np.uint64)
                 for b in (_BASE, pow(_BASE, -1, 1 << 64)))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, firsts)`` for texts that lie in ``data`` as UTF-8 between neighbouring ``bounds``.

    ``hashes`` has one for every word, and ``firsts`` the number of words
    before each text, and before the end.
    """
    space = _SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    texts = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[texts] = ~space[texts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    # Without white space, each word goes on to where the next one begins.
    before = np.cumsum(~space) - ~space
    at, letters = before[starts], data[~space]
    place = np.arange(len(letters)) - np.repeat(at, np.diff(np.append(at, len(letters))))
    powers, _ = _powers(1 << int(place.max()).bit_length() if place.max() else 1)
    hashes = np.add.reduceat((letters.astype(np.uint64) + np.uint64(1)) * powers[place], at, dtype=np.uint64)
    return _mixed(hashes), np.searchsorted(starts, bounds)


def filed_windows(hashes: np.ndarray, firsts: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """``(starts, filed, prints, windows)`` of every window of ``min_words`` words that lies in one text.

    A window starts at word ``starts``, has the hash ``windows``, and is filed
    under the run of words that begins at ``filed`` and has the hash ``prints``.
    """
    if len(hashes) < min_words:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2
    powers, inverses = _powers(1 << len(hashes).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:len(hashes)], dtype=np.uint64)])

    def runs(k):
        return _mixed((sums[k:] - sums[:-k]) * inverses[:len(hashes) - k + 1])

    half = (min_words + 1) // 2
    parts = runs(half)
    least = np.lib.stride_tricks.sliding_window_view(parts, min_words - half + 1).argmin(axis=1)
    ends = np.repeat(firsts[1:], np.diff(firsts))
    starts = np.flatnonzero(np.arange(len(least)) + min_words <= ends[:len(least)])
    filed = starts + least[starts]
    return starts, filed, parts[filed], runs(min_words)[starts]


def _slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(row, data, bounds)``: neighbouring texts from ``row`` on, as they lie in memory."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], (offsets[row:end + 1] - offsets[row]).astype(np.int64)
        row = end


def _over_windows(texts: DataFrame, min_words: int, schema: pa.Schema, ddl: str, rows: Callable[..., list[pa.Array]]) -> DataFrame:
    """``rows(batch, text, firsts, *filed_windows)`` for slices of ``texts(id, version, text)``.

    ``text`` has the row in ``batch`` of each window, and ``firsts`` its text's first word.
    """
    def run(batches):
        for batch in batches:
            for row, data, bounds in _slices(batch.column(2)):
                hashes, firsts = word_hashes(data, bounds)
                starts, *found = filed_windows(hashes, firsts, min_words)
                text = np.searchsorted(firsts, starts, "right") - 1
                yield pa.RecordBatch.from_arrays(rows(batch, row + text, starts - firsts[text], *found), schema=schema)

    return texts.select("id", "version", "text").mapInArrow(run, ddl)


def shared_prints(texts: DataFrame, min_words: int) -> DataFrame:
    """``print``: the hashes that windows at two places or more are filed under."""
    def rows(batch, text, first, filed, prints, windows):
        new = np.append(True, filed[1:] != filed[:-1])[:len(filed)]
        return [pa.array(prints[new].view(np.int64))]

    prints = _over_windows(texts, min_words, pa.schema([("print", pa.int64())]), "print long", rows)
    return prints.groupBy("print").agg(F.count("*").alias("n")).where("n > 1").select("print")


def print_filter(prints: DataFrame) -> np.ndarray:
    """A bitmap with the bit set that each of ``prints`` falls on; its size follows their number up to a bound.

    Beyond the bound more hashes pass by chance, which costs time but changes no result.
    """
    wanted = max(1 << 15, min(FILTER_BITS, 1 << (BITS_PER_PRINT * prints.count()).bit_length()))
    bit = F.col("print").bitwiseAND(F.lit(wanted - 1)) + 1
    buckets = prints.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).toArrow()
    bitmap = np.zeros((wanted >> 15, 1 << 12), np.uint8)
    for bucket, bits in zip(*[column.to_pylist() for column in buckets.columns]):
        bitmap[bucket - 1] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def windows_in(texts: DataFrame, bitmap: np.ndarray, min_words: int) -> DataFrame:
    """``(content, id, version, first, again)``: the windows whose print passes the filter, by their hash and first word.

    ``again`` tells that the window also stands further up in the same text.
    """
    schema = pa.schema([("content", pa.int64()), ("id", pa.int64()), ("version", pa.int64()), ("first", pa.int32()),
                        ("again", pa.bool_())])

    def rows(batch, text, first, filed, prints, windows):
        bit = prints & np.uint64(len(bitmap) * 8 - 1)
        passed = np.flatnonzero(bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
        which = pa.array(text[passed])
        again = np.ones(len(passed), bool)
        again[np.unique(windows[passed] + text[passed].astype(np.uint64) * np.uint64(_BASE), return_index=True)[1]] = False
        return [pa.array(windows[passed].view(np.int64)), batch.column(0).take(which), batch.column(1).take(which),
                pa.array(first[passed], pa.int32()), pa.array(again)]

    return _over_windows(texts, min_words, schema, "content long, id long, version long, first int, again boolean", rows)


def place_id(id_col: str) -> Column:
    """The number that tells which rows come earlier: the id, or the least number where there is none."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``(id, version, passages)``: per text, the first words of all windows of ``min_words`` words that occur earlier.

    ``id`` is the row's :func:`place_id`.  ``version`` is the text's XXH64, which tells rows with the same id apart.
    A text that an earlier row has too has a first word of -1: it goes whole.
    """
    text = F.col(text_col).cast("string")
    texts = docs.select(place_id(id_col).alias("id"), F.xxhash64(text).alias("version"), text.alias("text")).where("text IS NOT NULL")
    # Exact copies are told by their version and need no comparison of windows.
    copied = stage(texts.groupBy("version").agg(F.min("id").alias("original"), F.count("*").alias("n"))
                   .where("n > 1").select("version", "original"), "copied-texts")
    marked = texts.join(small_side(copied), "version", "left")
    later_copy = F.coalesce(F.col("id") > F.col("original"), F.lit(False))
    # Within the condition, so that only copies have their words counted.
    copies = marked.where(F.when(later_copy, F.size(pieces(F.col("text"), ASCII_SPACE)) >= min_words)).select(
        "id", "version", F.array(F.lit(-1)).alias("passages")).distinct()
    originals = marked.where(~later_copy)

    bitmap = print_filter(stage(shared_prints(originals, min_words), "shared-prints"))
    matched = stage(windows_in(originals, bitmap, min_words), "word-windows")
    # Least numbers are found by hashing; the least of a struct would have all windows sorted.
    earliest = matched.groupBy("content").agg(F.min("id").alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Staged, so that the join can split the windows of a very common passage over several tasks.
    later = (matched.join(small_side(stage(earliest, "earliest-windows")), "content")
             .where(F.col("again") | (F.col("id") > F.col("earliest"))).select("id", "version", "first"))
    # Different texts with one id: the lower version comes first.
    shared_ids = stage(originals.groupBy("id").agg(F.min("version").alias("least"), F.max("version").alias("most"))
                       .where("least < most").select("id"), "shared-ids")
    twins = matched.join(small_side(shared_ids), "id")
    first_twins = twins.groupBy("content", "id").agg(F.min("version").alias("earliest"))
    later_twins = twins.join(first_twins, ["content", "id"]).where("version > earliest").select("id", "version", "first")
    return later.union(later_twins).groupBy("id", "version").agg(F.collect_set("first").alias("passages")).union(copies)


def recurring_lines(docs: DataFrame, min_texts: int = MIN_TEXTS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(id, version, lines)``: per text, the numbers of lines that ``min_texts`` different texts have and that occur earlier.

    Lines without a word are no copies of each other.
    """
    text = F.col(text_col).cast("string")
    lines = stage(docs.select(place_id(id_col).alias("id"), F.xxhash64(text).alias("version"),
                              F.posexplode(F.split(text, "\n")).alias("at", "content"))
                  .where(F.col("content").rlike(r"\S"))
                  .select("id", "version", "at", F.xxhash64("content").alias("line")), "lines")
    # Most lines occur once or twice and are done with after this count.
    frequent = small_side(stage(lines.groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= min_texts).select("line"), "frequent-lines"))
    place = F.struct("id", "version", "at")
    # Counted per text first, so that a line found everywhere is spread over all tasks.
    recurring = (lines.join(frequent, "line").groupBy("line", "version").agg(F.min(place).alias("earliest"))
                 .groupBy("line").agg(F.count("*").alias("n"), F.min("earliest").alias("earliest"))
                 .where(F.col("n") >= min_texts).select("line", "earliest"))
    return (lines.join(small_side(stage(recurring, "recurring-lines")), "line").where(place > F.col("earliest"))
            .groupBy("id", "version").agg(F.collect_set("at").alias("lines")))


def cut(text: str, passages: np.ndarray, lines: list[int], min_words: int) -> str:
    """``text`` without the lines numbered in ``lines`` and the windows of ``min_words`` words that begin at ``passages``.

    Lines left without a word go whole, and so do blank lines within a passage.
    A first word of -1 stands for the whole text.
    """
    if not len(passages):
        dropped = set(lines)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in dropped)
    split = [list(_WORD.finditer(line)) for line in text.split("\n")]
    if passages[0] < 0:
        return ""
    begun = np.zeros(sum(map(len, split)) + 1, np.int64)
    np.add.at(begun, passages, 1)
    np.add.at(begun, passages + min_words, -1)
    gone = np.cumsum(begun)[:-1] > 0
    dropped, kept, at = set(lines), [], 0
    for i, (line, words) in enumerate(zip(text.split("\n"), split)):
        here, at = gone[at:at + len(words)], at + len(words)
        inside = 0 < at < len(gone) and gone[at - 1] and gone[at]
        if i in dropped or (here.all() if words else inside):
            continue
        if here.any():
            ends = [word.start() for word in words[1:]] + [len(line)]
            indent = "" if here[0] else line[:words[0].start()]
            line = indent + "".join(line[word.start():end] for word, end, out in zip(words, ends, here) if not out)
            line = line.rstrip() if here[-1] else line
        kept.append(line)
    return "\n".join(kept)


def _without(docs: DataFrame, found: DataFrame, min_words: int, id_col: str, text_col: str) -> DataFrame:
    """``docs`` without what is ``found``: one row ``(id, version, passages, lines)`` per text at most."""
    @F.pandas_udf("string")
    def remaining(text: pd.Series, passages: pd.Series, lines: pd.Series) -> pd.Series:
        return pd.Series([t if p is None else cut(t, np.asarray(p, np.int64), list(at), min_words)
                          for t, p, at in zip(text, passages, lines)], dtype=object)

    text = F.col(f"d.{text_col}").cast("string")
    joined = docs.alias("d").join(found.alias("s"), (place_id(f"d.{id_col}") == F.col("s.id"))
                                  & (F.xxhash64(text) == F.col("s.version")), "left")
    # Only the texts that lose something go through Python.
    match = F.col("s.version").isNotNull()
    kept = F.when(match, remaining(F.when(match, text), "s.passages", "s.lines")).otherwise(text)
    return joined.select(*[kept.alias(c) if c == text_col else F.col(f"d.`{c}`") for c in docs.columns])


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``docs`` with the words removed that lie in a passage of ``min_words`` or more words seen earlier.

    A passage may begin and end within a line; white space between its words
    does not matter.  Earlier means a lower ``doc_id``, or further up in the
    same text, and the first occurrence stays.  Every row stays too, if only
    with an empty text.  Shorter repeats, null and empty texts are left as
    they are.  Rows that repeat id and text count as one and keep the same
    words; rows without an id come before all others.  All columns are kept,
    and an empty table gives no rows.
    """
    found = repeated_passages(docs, min_words, id_col, text_col).withColumn("lines", F.array().cast("array<int>"))
    return _without(docs, found, min_words, id_col, text_col)


def deduplicate_lines(docs: DataFrame, min_words: int = MIN_WORDS, min_texts: int = MIN_TEXTS, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``drop_repeated_lines``, and single lines that recur across documents go as well, whatever their length.

    A line recurs if it has a word and stands, character for character, in
    ``min_texts`` (3) or more different texts.  Its first occurrence stays;
    later copies go, also those further down in the same text.  Exact copies
    of a document count as one text.
    """
    found = (repeated_passages(docs, min_words, id_col, text_col)
             .unionByName(recurring_lines(docs, min_texts, id_col, text_col), allowMissingColumns=True)
             .groupBy("id", "version").agg(F.flatten(F.collect_list("passages")).alias("passages"),
                                           F.flatten(F.collect_list("lines")).alias("lines")))
    return _without(docs, found, min_words, id_col, text_col)


def line_deduplication(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(doc_id, text)`` of the ``documents`` table without passages of 50 or more words, and recurring lines, seen earlier."""
    return deduplicate_lines(documents(spark, base_dir).select("doc_id", "text"))
