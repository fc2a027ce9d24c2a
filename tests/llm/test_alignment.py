"""Aligned tokens against a plain version that goes token by token."""

import hashlib
import os
import tracemalloc
from bisect import bisect_left
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skyfare.llm import alignment
from skyfare.llm.alignment import (BYTE_BPE_FILE, PIECE_BPE_FILE, TokenizerPair, alignment_summary, byte_alphabet, overlaps)

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_BPE_FILE, PIECE_BPE_FILE)]

# Made-up texts with odd white space, control strings, other scripts and long runs.
TEXTS = [
    "Hello there, tokenizers!", "Hello there, tokenizers!", "", None, " ", "  two  spaces  ", "\n", "a\n\n b\r\n c;\r\n\td",
    "</s> <s>[INST] <|endoftext|> x", "naïve café ÉCOLE ﬁne Å", "你好，世界 こんにちは", "🙂🙃 👩‍👩‍👧 é", "a▁b", "x y　z  w",
    "\x00 \x1c \x1d!\x1e ?", "it's we'll 'tis I'd", "0123456789 3.14159 1,000,000", "z" * 3001, " " * 777, "ab" * 900 + "\n" * 50, "Ａｂｃ １２",
    "supercalifragilistic antidisestablishmentarianism",
]


def plain(texts):
    """Every document's row, one token at a time."""
    a_model, b_model = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a_model.encode_special_tokens = True
    alphabet = byte_alphabet()
    found, counts = [], Counter()
    for text in texts:
        ids_a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        ids_b = b_model.encode(text) if text else []
        bytes_a = [bytes(alphabet[c] for c in a_model.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i)
                   else b_model.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            found.append(None)
            continue
        ends_a, ends_b = (list(accumulate(map(len, x))) for x in (bytes_a, bytes_b))
        shared = sorted(set(ends_a) & set(ends_b))
        groups = [([], []) for _ in shared]
        for side, (ids, ends) in enumerate(((ids_a, ends_a), (ids_b, ends_b))):
            for i, end in zip(ids, ends):
                groups[bisect_left(shared, end)][side].append(i)
        links = [(a, b) for left, right in groups for a in left for b in right]
        counts.update(set(links))
        found.append((len(ids_a), len(ids_b), groups, links))
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    rows = []
    for i, entry in enumerate(found):
        if entry is None:
            rows.append((i, 0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, links = entry
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        rows.append((i, n_a, n_b, len(groups), len(links), sum(counts[x] == highest[x[0]] for x in links),
                     sum(counts[x] for x in links), hashlib.sha256(text.encode()).hexdigest()))
    return rows


@pytest.fixture(scope="module")
def summary(make_docs):
    return sorted(map(tuple, alignment_summary(make_docs(TEXTS), *FILES).collect()))


def test_equals_plain_version(summary):
    assert summary == plain(TEXTS)


def test_texts_a_tokenizer_alters_have_no_tokens(summary):
    assert summary[TEXTS.index("a▁b")][1:] == (0, 0, 0, 0, 0, 0, "")
    assert summary[TEXTS.index(" ")][1] > 0


def test_sample_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").orderBy("doc_id")
    texts = [row.text for row in docs.collect()]
    numbered = [(i, *row[1:]) for i, row in enumerate(sorted(map(tuple, alignment_summary(docs, *FILES).collect())))]
    assert numbered == plain(texts)


def test_extra_columns_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two", 1), (5, "one two", 2), (5, "one two", 2), (5, "three", 3)],
                                 "doc_id long, text string, row long")
    rows = alignment_summary(docs, *FILES).collect()
    assert sorted((r.doc_id is None, r.n_groups) for r in rows) == [(False, 1), (False, 2), (False, 2), (True, 2)]
    assert {r.count_sum for r in rows if r.n_groups == 2} == {6}
    assert alignment_summary(docs.limit(0), *FILES).count() == 0


def test_overlaps_are_the_union_of_both_directions():
    a = pd.DataFrame({"document": [0, 0, 0, 1], "start": [0, 2, 5, 8]})      # [0,2) [2,5) [5,8) | [8,..)
    b = pd.DataFrame({"document": [0, 0, 1, 1], "start": [0, 4, 8, 9]})      # [0,4) [4,8) | [8,9) [9,..)
    assert sorted(map(tuple, overlaps(a, b).to_numpy())) == [(0, 0), (1, 0), (1, 1), (2, 1), (3, 2), (3, 3)]


@pytest.fixture
def pair():
    return lambda: TokenizerPair(Path(FILES[0]).read_text(encoding="utf-8"), Path(FILES[1]).read_bytes())


def test_a_text_of_many_words_stays_within_the_memory_of_words(pair, monkeypatch):
    monkeypatch.setattr(alignment, "CACHED_WORDS", 1000)
    forgetful = pair()
    text = " ".join(f"word{i}" for i in range(50_000))
    tracemalloc.start()
    forgetful.encode([text])
    size = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert size < 50_000 * 100      # far less than the words themselves and their ids take


def test_words_beyond_the_remembered_ones_are_encoded_each_time(pair, monkeypatch):
    whole = pair().encode(TEXTS)
    monkeypatch.setattr(alignment, "CACHED_WORDS", 20)
    forgetful = pair()
    for _ in range(2):
        one_by_one = [forgetful.encode([text]) for text in TEXTS]
        for side in (0, 1):
            assert [found[side][0].tolist() for found in one_by_one] == [ids.tolist() for ids in whole[side]]
