import random

from pyspark.sql import functions as F

from skyfare.llm import lines


def plain(texts, min_words):
    """Drop each line that lies in a run of min_words words which also starts at an earlier place."""
    docs = [t.split("\n") for t in texts]
    for d, doc in enumerate(docs):
        gone = set()
        for e, earlier in enumerate(docs[:d + 1]):
            for i in range(len(doc)):
                for j in range(len(earlier) if e < d else i):
                    n = 0
                    while i + n < len(doc) and j + n < len(earlier) and doc[i + n] == earlier[j + n]:
                        n += 1
                    if sum(len(x.split()) for x in doc[i:i + n]) >= min_words:
                        gone.update(range(i, i + n))
        yield "\n".join(x for i, x in enumerate(doc) if i not in gone)


def plain_words(texts, min_words):
    """The words of each text outside all runs of min_words words that start at an earlier place too."""
    seen = set()
    for words in map(str.split, texts):
        gone = set()
        for i in range(len(words) - min_words + 1):
            run = tuple(words[i:i + min_words])
            if run in seen:
                gone.update(range(i, i + min_words))
            seen.add(run)
        yield [w for i, w in enumerate(words) if i not in gone]


def test_removes_exactly_the_later_passages(make_docs):
    rng = random.Random(5)
    pool = [" ".join(rng.choice("abcdefghij") for _ in range(rng.randrange(8))) for _ in range(12)]
    texts = []
    for _ in range(40):
        text = [rng.choice(pool) for _ in range(rng.randrange(14))]
        if texts and rng.random() < 0.6:
            old = rng.choice(texts).split("\n")
            at = rng.randrange(len(old))
            text[3:3] = old[at:at + rng.randrange(1, 9)]
        texts.append("\n".join(text))
    docs = make_docs(texts).withColumn("spans", F.lit("extra")).withColumn("id", F.lit(7))
    got = lines.drop_repeated_lines(docs, min_words=10)
    assert got.columns == docs.columns
    left = [r.text.split() for r in got.orderBy("doc_id").collect()]
    assert left == list(plain_words(texts, 10))
    whole_lines = [t.split() for t in plain(texts, 10)]
    assert all(len(x) <= len(y) for x, y in zip(left, whole_lines, strict=True)) and left != whole_lines
    assert whole_lines != [t.split() for t in texts]


def test_odd_rows(make_docs):
    passage = " ".join(f"w{i}" for i in range(50))
    docs = make_docs([(5, passage), (5, passage), (5, f"own\n{passage}"), (9, f"{passage}\nown"), (None, None), (7, ""), (8, "short"), (9, "short")])
    got = sorted((str(r.doc_id), str(r.text)) for r in lines.drop_repeated_lines(docs).collect())
    first = [t for i, t in got if i == "5"]
    assert sorted(first) in ([passage, passage, "own"], ["", "", f"own\n{passage}"], sorted([passage, passage, "own"]))
    assert [g for g in got if g[0] != "5"] == [("7", ""), ("8", "short"), ("9", "own"), ("9", "short"), ("None", "None")]
    assert lines.drop_repeated_lines(make_docs([])).count() == 0


def test_recurring_lines_stay_only_where_they_come_first(make_docs):
    footer = "All rights reserved."
    docs = make_docs([f"one\n\n{footer}\n{footer}", f"{footer}\n\ntwo\npair", f"three\n\npair\n{footer}", "only copies",
                      "only copies", "only copies", footer, None, ""]).withColumn("line", F.lit("extra"))
    got = lines.deduplicate_lines(docs)
    assert got.columns == docs.columns
    assert [r.text for r in got.orderBy("doc_id").collect()] == [
        f"one\n\n{footer}", "\ntwo\npair", "three\n\npair", "only copies", "only copies", "only copies", "", None, ""]


def test_passages_and_recurring_lines_go_together(make_docs):
    passage = "\n".join(" ".join(f"w{i}{j}" for j in range(10)) for i in range(5))
    texts = [f"head\n{passage}\na", f"head\nb\n{passage}", "head\nc"]
    got = lines.deduplicate_lines(make_docs(texts)).orderBy("doc_id").collect()
    assert [r.text for r in got] == [texts[0], "b", "c"]


def test_passages_within_lines_are_cut_to_the_word(make_docs):
    passage = " ".join(f"w{i}" for i in range(50))
    texts = [f"before {passage} after\nend", f"  one two {passage.replace('w20 ', 'w20\n\n')} three\n\nfour", f"five {passage}\nsix",
             f"seven {passage[3:]}"]
    got = lines.drop_repeated_lines(make_docs(texts)).orderBy("doc_id").collect()
    assert [r.text for r in got] == [texts[0], "  one two\nthree\n\nfour", "five\nsix", texts[3]]


def test_texts_that_share_an_id_are_compared_too(make_docs):
    passage = " ".join(f"word{i}" for i in range(60))
    docs = make_docs([(7, "one " + passage), (7, "other " + passage), (None, "none " + passage)])
    kept = [row.text for row in lines.drop_repeated_lines(docs).collect()]
    assert sorted(text.split()[0] for text in kept) == ["none", "one", "other"]
    assert sorted(len(text.split()) for text in kept) == [1, 1, 61]
    assert max(kept, key=len).startswith("none")

    docs = make_docs([(7, "one " + passage), (7, "other " + passage)])
    assert sorted(len(row.text.split()) for row in lines.drop_repeated_lines(docs).collect()) == [1, 61]
