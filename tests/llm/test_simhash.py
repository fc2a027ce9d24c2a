import random

import pytest
import xxhash
from pyspark.sql import functions as F

from skyfare.llm import simhash
from skyfare.llm.components import connected_components


def plain_fingerprint(text, k=3):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in __import__("re").split("[\x20\x09-\x0d]+", lowered) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fps, max_bits):
    """Least index reachable over links of at most max_bits differing bits."""
    group = list(range(len(fps)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(fps):
            for j, b in enumerate(fps):
                if (a ^ b).bit_count() <= max_bits and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


TEXTS = ["", None, " \t\n", "one", "One", "one two", "one two three", "Ünï ONE ünï", "a b c\x1cd e",
         " ".join(f"w{i}" for i in range(900)), " ".join(f"w{i}" for i in range(901)), "same words here " * 700]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint_matches_the_definition(text):
    assert simhash.fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_groups_match_brute_force(make_docs):
    rng = random.Random(3)
    base = [f"v{i}" for i in range(120)]
    texts = list(TEXTS)
    for _ in range(60):
        words = list(base)
        words[rng.randrange(120)] = "x"
        texts.append(" ".join(words))
    docs = make_docs(texts).withColumn("fp", F.lit("extra")).withColumn("component_id", F.lit(1))
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    want = plain_groups([plain_fingerprint(t) for t in texts], 2)
    assert [got[i].component_id for i in range(len(texts))] == want
    assert got[5].fingerprint == f"{plain_fingerprint(texts[5]):016x}"


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
@pytest.mark.parametrize("bucket", [2, 10_000])
def test_links_join_the_same_groups_in_small_and_crowded_buckets(spark, monkeypatch, max_bits, bucket):
    monkeypatch.setattr(simhash, "BUCKET_PAIRS", bucket)
    rng = random.Random(max_bits)
    centres = [rng.getrandbits(64) for _ in range(4)]
    fps = list({c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for c in centres for _ in range(20)})
    signed = [f - (1 << 64) if f >> 63 else f for f in fps]
    links = simhash.fingerprint_links(spark.createDataFrame([(f,) for f in signed], "fp long"), max_bits)
    component = {r.node: r.component for r in connected_components(links).collect()}
    want = plain_groups(fps, max_bits)
    got = [component.get(f, f) for f in signed]
    assert len(set(zip(want, got))) == len(set(want)) == len(set(got))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(20)] + [(7, 7), (201, 200), (200, 201)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 120), 100), 200: 200, 201: 200}


def test_odd_rows(make_docs):
    assert simhash.near_duplicate_groups(make_docs([])).count() == 0
    docs = make_docs([(4, "a b c d"), (4, "a b c d"), (None, "a b c d"), (9, "other words entirely here"), (None, None)])
    got = sorted((str(r.doc_id), str(r.component_id)) for r in simhash.near_duplicate_groups(docs).collect())
    assert got == [("4", "4"), ("4", "4"), ("9", "9"), ("None", "4"), ("None", "None")]
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["4", "9", "None", "None"]


def test_different_texts_under_one_id_are_kept(make_docs):
    near = [" ".join(f"v{i}" for i in range(900)), " ".join(f"v{i}" for i in range(901))]
    assert 0 < (simhash.fingerprint(near[0]) ^ simhash.fingerprint(near[1])).bit_count() <= 2
    docs = make_docs([(4, "a b c d"), (4, "other words entirely here"), (4, "a b c d"), (9, "a b c d"), (5, near[0]), (5, near[1])])
    kept = simhash.keep_one_per_group(docs).collect()
    assert sorted((r.doc_id, r.text) for r in kept if r.doc_id != 5) == [(4, "a b c d"), (4, "other words entirely here")]
    assert sum(r.doc_id == 5 for r in kept) == 1
