import random

from pyspark.sql import functions as F

from skyfare.llm import languages, toxicity
from skyfare.llm.common import documents, read


def best_sum(scores):
    """First and last of the segment with the largest sum, the shortest of equals."""
    return max(((sum(scores[i:j + 1]), i - j, i, j) for i in range(len(scores)) for j in range(i, len(scores))), default=None)


def plain_segments(scores, offset=0):
    """The definition: take the best segment, then go on left and right of it."""
    best = best_sum(scores)
    if not best or best[0] <= 0:
        return []
    _, _, i, j = best
    return plain_segments(scores[:i], offset) + [(i + offset, j + offset)] + plain_segments(scores[j + 1:], offset + j + 1)


def test_maximal_segments_match_the_definition():
    rng = random.Random(2)
    for _ in range(300):
        scores = [rng.choice([-1.0, -1.0, -1.0, 1.5 + rng.random(), 0.3 + rng.random()]) for _ in range(rng.randrange(25))]
        got = toxicity.maximal_segments([(i, s) for i, s in enumerate(scores) if s > 0], -1.0)
        assert [g[:2] for g in got] == plain_segments(scores)


def test_toxic_documents_are_found(spark, sf001):
    docs, labels = documents(spark, sf001), read(spark, sf001, "labels")
    rows = toxicity.toxicity_scores(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    assert docs.count() >= len(rows) > 50
    flagged = [r for r in rows if r.predicted]
    assert flagged and sum(r.toxic for r in flagged) / len(flagged) >= 0.9


def test_toxicity_of_odd_rows(make_docs):
    # Invented insults stand for toxic words.
    texts = [f"{a} {w} {b} plain words follow" for w in ("zonk", "bleeg") for a in "abcdefgh" for b in "ijklmnop"]
    calm = [f"{a} {w} {b} plain words follow" for w in ("tree", "river") for a in "abcdefgh" for b in "ijklmnop"]
    labelled = make_docs(texts + calm).withColumn("toxic", (F.col("doc_id") < len(texts)).cast("int"))
    model = toxicity.learn_toxicity(labelled)
    assert set(model.scores) == {"zonk", "bleeg"}
    odd = make_docs([None, "", "calm words", "calm zonk bleeg words " + "more " * 30, "ZONK!bleeg", (None, "x")][:5])
    rows = toxicity.score_toxicity(odd.withColumn("score", F.lit("extra")), model).orderBy("doc_id").collect()
    assert [r.score >= 0.7 for r in rows] == [False, False, False, True, True]
    assert (rows[3].passages[0]["first"], rows[3].passages[0]["last"]) == (1, 2)
    none = toxicity.learn_toxicity(labelled.limit(0))
    assert toxicity.score_toxicity(odd, none).where("score >= 0.7").count() == 0
    assert toxicity.score_toxicity(make_docs([]), model).count() == 0


def test_toxic_words_may_be_common(make_docs):
    """Also where most words of the training rows are toxic (invented ones here)."""
    texts = [f"zonk bleeg {a} zonk {b} bleeg" for a in "abcdefgh" for b in "ijklmnop"]
    calm = [f"tree {a} {b} river" for a in "abcdefgh" for b in "ij"]
    model = toxicity.learn_toxicity(make_docs(texts + calm).withColumn("toxic", (F.col("doc_id") < len(texts)).cast("int")))
    rows = toxicity.score_toxicity(make_docs(["a tree by the river", "zonk bleeg zonk bleeg zonk", "a"]), model).orderBy("doc_id").collect()
    assert [r.score >= 0.7 for r in rows] == [False, True, False]
    assert len(rows[1].passages) == 1


def test_languages_of_unseen_documents(spark, sf001):
    found = languages.document_languages(spark, sf001).where("held_out").join(
        documents(spark, sf001).select("doc_id", "lang"), "doc_id").where("lang IS NOT NULL").collect()
    assert len(found) > 100
    assert sum(r.lang_pred == r.lang for r in found) / len(found) > 0.95


def test_language_shares_and_odd_rows(make_docs):
    def prose(letters, n):
        rng = random.Random(n)
        return " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))
    docs = make_docs([prose("abcde", 900), prose("vwxyz", 900)])
    model = languages.learn_languages(docs.withColumn("lang", F.when(F.col("doc_id") == 0, "aa").otherwise("zz")))
    texts = [None, "", "12 !?", prose("abcde", 300), prose("abcde", 300) + " " + prose("vwxyz", 100), "한국어", "a"]
    rows = languages.identify_languages(make_docs(texts).withColumn("score", F.lit("x")), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[:5]] == ["und", "und", "und", "aa", "aa"] and rows[3].score == 1
    assert 0.7 < rows[4].score < 0.8 and set(rows[4].languages) == {"aa", "zz"}
    assert rows[5].lang_pred in ("aa", "zz")
    assert languages.identify_languages(docs, languages.learn_languages(docs.limit(0))).where("lang_pred <> 'und'").count() == 0
    kept = languages.keep_identified(make_docs(texts + ["x"] * 20))
    assert {r.doc_id for r in kept.collect()} == set(range(3, 27)) and kept.columns == docs.columns


def test_texts_with_letters_stay_when_no_row_names_its_language(make_docs):
    docs = make_docs([None, "", "12 !?", "some words", "한국어"]).withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in languages.keep_identified(docs).collect()} == {3, 4}
