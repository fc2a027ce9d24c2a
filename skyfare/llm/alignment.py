"""Align the tokens that two tokenizers cut the same text into.

Both sides' tokens get byte positions in the text.  A merge on these positions
gives every token start the other side's token that covers it.  The union of
both directions holds all overlaps, and a start that meets the other side's
start opens a group: the smallest stretch of text that both sides cut out whole.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from functools import lru_cache
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skyfare.llm.common import documents, stage

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_BPE_FILE = "piece_bpe_32k.model"
BATCH_BYTES = 1 << 18            # text aligned at once, unless one text is longer
CACHED_WORDS = 400_000           # words a worker remembers, in some 80 MB; others are encoded for each batch
BROADCAST_PAIRS = 1_000_000      # rows of three integers: some 50 MB

# Spark gives out the cores; threads of a task's own would take others'.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

_WORD_START = re.compile(r"(?<=\S)(?=[ \n])")
_LINKS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("links", pa.int64())]))
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                     ("groups", pa.string()), ("links", _LINKS)])
_DDL = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<struct<a:int,b:int,links:long>>"


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others follow from U+0100 on.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or (161 <= b and b != 173)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Ids:
    """The ids of numbered words, one word after the other."""

    def __init__(self, flat: np.ndarray, sizes: np.ndarray):
        self.flat, self.sizes = flat, sizes
        self._starts = np.cumsum(sizes) - sizes

    @classmethod
    def of(cls, words: list[list[int]]) -> _Ids:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        return cls(np.fromiter(chain.from_iterable(words), np.int32, sizes.sum()), sizes)

    def __add__(self, others: _Ids) -> _Ids:
        return _Ids(np.append(self.flat, others.flat), np.append(self.sizes, others.sizes))

    def texts(self, numbers: np.ndarray, n_words: np.ndarray) -> list[np.ndarray]:
        """The ids of texts that have ``n_words`` words each, whose numbers follow each other in ``numbers``."""
        sizes = self.sizes[numbers]
        ends = np.append(0, np.cumsum(sizes))
        flat = self.flat[np.repeat(self._starts[numbers] - ends[:-1], sizes) + np.arange(ends[-1])]
        return np.split(flat, ends[np.cumsum(n_words)])[:-1]

    def spelled(self, spelling: list[bytes]) -> list[bytes]:
        """What each id stands for."""
        return list(map(spelling.__getitem__, self.flat.tolist()))


class TokenizerPair:
    """A byte-level BPE (side a) and a piece model with byte fallback (side b) over the same texts.

    Words are encoded once and remembered.  That needs tokens that do not
    span the start of a word; where a piece does, whole texts are encoded.
    """

    def __init__(self, definition: str, model: bytes):
        parts = json.loads(definition)
        if (parts["pre_tokenizer"] or {}).get("type") != "ByteLevel" or parts["normalizer"]:
            raise ValueError("the first tokenizer has to be a byte-level one without a normalizer")
        self._a, self._b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
        self._a.encode_special_tokens = True     # their strings in a text are ordinary text
        alphabet = byte_alphabet()
        self.bytes_a = [b""] * (1 + max(self._a.get_vocab().values()))
        special = {token.content for token in self._a.get_added_tokens_decoder().values()}
        for token, i in self._a.get_vocab().items():
            self.bytes_a[i] = token.encode() if token in special else bytes(map(alphabet.__getitem__, token))
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        by_word = parts["pre_tokenizer"].get("use_regex", True) and not any(re.search("[^▁]▁|\n", p) for p in pieces)
        self._words = _WORD_START.split if by_word else lambda text: [text]
        self._most = CACHED_WORDS if by_word else 0
        self._lead = len(self._b.encode("."))
        self._numbers: defaultdict[str, int] = defaultdict()
        self._numbers.default_factory = self._numbers.__len__      # a new word gets the next number
        self._known = _Ids.of([]), _Ids.of([]), np.empty(0, bool)

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Both sides' ids of each text after a space.

        A text has none if it is null or empty, or if a side's tokens spell something else.
        """
        split = [self._words(" " + text) if text else [] for text in texts]
        n_words = np.array([len(words) for words in split], np.int64)
        n_known = len(self._numbers)
        numbers = np.fromiter(map(self._numbers.__getitem__, chain.from_iterable(split)), np.int64, n_words.sum())
        ids_a, ids_b, altered = self._known
        if n_new := len(self._numbers) - n_known:
            new_a, new_b, new_altered = self._learn(list(islice(reversed(self._numbers), n_new))[::-1])
            ids_a, ids_b, altered = ids_a + new_a, ids_b + new_b, np.append(altered, new_altered)
            if len(self._numbers) <= self._most:
                self._known = ids_a, ids_b, altered
            else:
                for _ in range(n_new):
                    self._numbers.popitem()
        if altered.any():
            text = np.repeat(np.arange(len(texts)), n_words)
            whole = np.bincount(text, altered[numbers], len(texts)) == 0
            numbers, n_words = numbers[whole[text]], n_words * whole
        return ids_a.texts(numbers, n_words), ids_b.texts(numbers, n_words)

    def _learn(self, words: list[str]) -> tuple[_Ids, _Ids, np.ndarray]:
        """Both sides' ids of ``words``, and which words a side's tokens do not spell."""
        ids_a = _Ids.of([found.ids for found in self._a.encode_batch_fast(words, add_special_tokens=False)])
        # Behind a full stop, a word is encoded as within a text; the stop's own ids are cut off.
        ids_b = _Ids.of([ids[self._lead:] for ids in self._b.encode(["." + word for word in words], num_threads=1)])
        altered = np.zeros(len(words), bool)
        data = "".join(words).encode()
        for ids, spelling in ((ids_a, self.bytes_a), (ids_b, self.bytes_b)):
            spelled = ids.spelled(spelling)
            if b"".join(spelled) != data:
                tokens = iter(spelled)
                altered |= [b"".join(islice(tokens, n)) != word.encode() for n, word in zip(ids.sizes.tolist(), words)]
        return ids_a, ids_b, altered


def covering(tokens: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
    """For each row of ``tokens``, the row number in ``others`` of the token that covers its start.

    Both frames are in order of ``start``, which counts bytes over all
    documents, and have a token at the start of each document.
    """
    return pd.merge_asof(tokens[["start"]], others[["start"]].assign(row=np.arange(len(others))), on="start")["row"].to_numpy()


def overlaps(tokens_a: pd.DataFrame, tokens_b: pd.DataFrame) -> pd.DataFrame:
    """``(a, b)``: the row numbers of all pairs of tokens that have a byte in common."""
    a = pd.DataFrame({"a": np.arange(len(tokens_a)), "b": covering(tokens_a, tokens_b)})
    b = pd.DataFrame({"a": covering(tokens_b, tokens_a), "b": np.arange(len(tokens_b))})
    return pd.concat([a, b]).drop_duplicates(ignore_index=True)


def token_frame(ids: list[np.ndarray], lengths: np.ndarray) -> pd.DataFrame:
    """``(document, id, start)`` of the tokens of several documents; ``lengths`` has the bytes of each id."""
    flat = np.concatenate([np.empty(0, np.int32), *ids])
    ends = np.cumsum(lengths[flat])
    return pd.DataFrame({"document": np.repeat(np.arange(len(ids)), [len(i) for i in ids]), "id": flat,
                         "start": ends - lengths[flat]})


def group_numbers(tokens: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
    """The group of each token: a new one begins where tokens of both sides start together."""
    return np.cumsum(others["start"].to_numpy()[covering(tokens, others)] == tokens["start"].to_numpy()) - 1


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal rows begin in sorted ``keys``."""
    changes = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(np.append(len(keys[0]) > 0, changes))


def _distinct(tokens: pd.DataFrame, groups: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(group, document, id, times)`` of the different ids in each group."""
    key = np.sort((groups.astype(np.int64) << 32) | tokens["id"].to_numpy())
    at = _runs(key)
    group = key[at] >> 32
    document = tokens["document"].to_numpy()[_runs(groups)][group]
    return group, document, key[at] & 0xFFFFFFFF, np.diff(np.append(at, len(key)))


def linked_ids(a: pd.DataFrame, groups_a: np.ndarray, b: pd.DataFrame, groups_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(document, a, b, links)``: the pairs of ids that share a group, and by how many pairs of tokens they do.

    Ids that repeat within a group are counted first, so that a long run of
    the same tokens makes no more pairs than it has different ids.
    """
    group_a, document, id_a, times_a = _distinct(a, groups_a)
    group_b, _, id_b, times_b = _distinct(b, groups_b)
    width = np.bincount(group_b)
    first = np.cumsum(width) - width
    width = width[group_a]
    left = np.repeat(np.arange(len(group_a)), width)
    right = first[group_a[left]] + np.arange(len(left)) - np.repeat(np.cumsum(width) - width, width)
    document, ids_a, ids_b, links = document[left], id_a[left], id_b[right], times_a[left] * times_b[right]
    order = np.argsort((document << 40) | (ids_a << 20) | ids_b)
    document, ids_a, ids_b, links = (x[order] for x in (document, ids_a, ids_b, links))
    at = _runs(document, ids_a, ids_b)
    return document[at], ids_a[at], ids_b[at], np.add.reduceat(links, at) if len(at) else links


class _Aligner:
    """Aligns batches of texts and writes the groups out as text."""

    def __init__(self, definition: str, model: bytes):
        self._pair = TokenizerPair(definition, model)
        self._length_a, self._length_b = (np.array([len(x) for x in table]) for table in (self._pair.bytes_a, self._pair.bytes_b))
        # Each id's text before another token of its side, and at the end of its side of a group.
        n_a, n_b = len(self._length_a), len(self._length_b)
        self._written = [f"{i}{mark}" for n, marks in ((n_a, ",|"), (n_b, ",;")) for mark in marks for i in range(n)]
        self._last_a, self._first_b, self._last_b = n_a, 2 * n_a, 2 * n_a + n_b

    def align(self, doc_ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
        ids_a, ids_b = self._pair.encode(texts)
        a, b = token_frame(ids_a, self._length_a), token_frame(ids_b, self._length_b)
        groups_a, groups_b = group_numbers(a, b), group_numbers(b, a)
        document, *pairs = linked_ids(a, groups_a, b, groups_b)
        each = np.arange(len(texts) + 1)
        links = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(document, each), pa.int32()),
            pa.StructArray.from_arrays([pa.array(x, f.type) for x, f in zip(pairs, _LINKS.value_type)], fields=list(_LINKS.value_type)))
        written = self._write(a, groups_a, b, groups_b)
        n_a, n_b = (np.array([len(i) for i in ids]) for ids in (ids_a, ids_b))
        ends = np.cumsum(n_a + n_b)
        groups = ["".join(written[end - n:end])[:-1] for n, end in zip(n_a + n_b, ends)]
        n_groups = np.bincount(a["document"].to_numpy()[_runs(groups_a)], minlength=len(texts))
        return pa.RecordBatch.from_arrays([doc_ids, *[pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups)],
                                           pa.array(groups, pa.string()), links], schema=_SCHEMA)

    def _write(self, a: pd.DataFrame, groups_a: np.ndarray, b: pd.DataFrame, groups_b: np.ndarray) -> list[str]:
        """Each token's text, in the order of groups and, within a group, side a first."""
        size_a, size_b = np.bincount(groups_a), np.bincount(groups_b)
        last_a, last_b = (np.append(g[1:] != g[:-1], True)[:len(g)] for g in (groups_a, groups_b))
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + (np.cumsum(size_b) - size_b)[groups_a]] = a["id"] + last_a * self._last_a
        order[np.arange(len(b)) + np.cumsum(size_a)[groups_b]] = b["id"] + np.where(last_b, self._last_b, self._first_b)
        return list(map(self._written.__getitem__, order.tolist()))


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> _Aligner:
    """One aligner, and one memory of words, per worker process."""
    return _Aligner(definition, model)


def _parts(batch: pa.RecordBatch):
    """``batch`` in slices whose texts, in the second column, have some ``BATCH_BYTES``."""
    start, size = 0, 0
    for i, length in enumerate(pc.binary_length(batch.column(1)).to_pylist()):
        size += length or 0
        if size >= BATCH_BYTES:
            yield batch.slice(start, i + 1 - start)
            start, size = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def align_tokens(docs: DataFrame, byte_bpe: str, piece_bpe: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, groups, links)`` for every row of ``docs``.

    ``byte_bpe`` and ``piece_bpe`` are the paths of the tokenizers' files,
    read where the job starts.  ``groups`` lists the ids of each group in
    order, as in ``a1,a2|b1;a3|b2,b3``.  ``links`` has one entry for each pair
    of ids that share a group, with the number of token pairs that do.

    Null and empty texts, and texts that a tokenizer does not reproduce byte
    for byte, have no tokens: zeros, an empty ``groups`` and no links.
    Repeated rows are aligned each, rows without an id too, extra columns are
    ignored, and an empty table gives no rows.  A text is aligned as a whole,
    however long.
    """
    definition, model = Path(byte_bpe).read_text(encoding="utf-8"), Path(piece_bpe).read_bytes()

    def run(batches):
        aligner = _aligner(definition, model)
        for batch in batches:
            for part in _parts(batch):
                yield aligner.align(part.column(0), part.column(1).to_pylist())

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, _DDL))


def link_counts(links: DataFrame) -> DataFrame:
    """``(a, b, documents, best)`` from one row ``(a, b)`` per document and pair of ids it links.

    ``documents`` counts the rows, and ``best`` tells the pairs whose count no
    other pair of the same ``a`` exceeds.
    """
    counts = links.groupBy("a", "b").agg(F.count("*").alias("documents"))
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    return counts.join(highest, "a").select("a", "b", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def alignment_summary(docs: DataFrame, byte_bpe: str, piece_bpe: str) -> DataFrame:
    """Per document: its tokens, groups and links, and how common its links are in all of ``docs``.

    ``n_best`` counts the links to the ids that a token's id is linked to in
    most documents, and ``count_sum`` adds up those numbers of documents over
    all links.  ``groups_sha256`` is empty without tokens.
    """
    aligned = stage(
        align_tokens(docs, byte_bpe, piece_bpe).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups",
            F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"), "links"), "token-alignment")
    links = aligned.select("row", F.inline("links"))
    counts = stage(link_counts(links), "token-links")
    known = F.broadcast(counts) if counts.count() <= BROADCAST_PAIRS else counts
    per_row = links.join(known, ["a", "b"]).groupBy("row").agg(
        F.sum("links").alias("n_links"), F.sum(F.when(F.col("best"), F.col("links"))).alias("n_best"),
        F.sum(F.col("links") * F.col("documents")).alias("count_sum"))
    sums = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")]
    return aligned.drop("links").join(per_row, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", *sums, "groups_sha256")


def token_alignment(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two public tokenizers' tokens line up in every row of the ``documents`` table.

    ``tokenizer_dir`` defaults to the folder that ``TOKENIZER_DIR`` names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return alignment_summary(documents(spark, base_dir), os.path.join(folder, BYTE_BPE_FILE), os.path.join(folder, PIECE_BPE_FILE))
