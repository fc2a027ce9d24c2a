import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyfare.llm import repeats


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = set()
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone.update(range(i, i + length))
        runs = sum(i - 1 not in gone for i in gone)
        yield len(d), bytes(d[i] for i in range(len(d)) if i not in gone), len(gone), runs


def corpus(rng):
    def text(n):
        return "".join(rng.choice("abcdefgh é\n") for _ in range(n))
    shared, long = text(130), text(900)
    texts = [None, "", "short", "a" * 300, long, long, long[100:700], text(50) + shared, shared + text(40), text(30) + shared + text(300),
             text(500), "abc" * 100, long[:99], long[300:400]]
    for _ in range(12):        # near copies, each with a changed letter or two
        copy = list(long)
        for _ in range(rng.randrange(1, 3)):
            copy[rng.randrange(len(copy))] = "X"
        texts.append("".join(copy))
    return texts + [text(80) + t[50:50 + rng.randrange(90, 120)] + text(10) for t in texts[-6:]]


@pytest.mark.parametrize("chunk", [1 << 22, 37])
def test_removes_exactly_the_repeated_bytes(make_docs, monkeypatch, chunk):
    monkeypatch.setattr(repeats, "_CHUNK", chunk)
    texts = corpus(random.Random(chunk))
    docs = make_docs(texts).withColumn("version", F.lit("extra")).withColumn("data", F.lit(1))
    rows = repeats.remove_repeats(docs, length=100).orderBy("doc_id").collect()
    for row, want, text in zip(rows, plain(texts, 100), texts, strict=True):
        assert (row.n_bytes, bytes(row.kept), row.n_removed, row.n_spans) == want, text


def test_repeated_rows_and_rows_without_an_id(make_docs):
    text = "".join(random.Random(1).choice("abcdefgh") for _ in range(450))
    rows = repeats.remove_repeats(make_docs([(1, text), (1, text), (None, text + "x"), (None, "y"), (1, "z")])).collect()
    assert sorted((str(r.doc_id), bytes(r.kept)) for r in rows) == [
        ("1", b""), ("1", b""), ("1", b"z"), ("None", b"x"), ("None", b"y")]
    assert repeats.remove_repeats(make_docs([])).count() == 0
