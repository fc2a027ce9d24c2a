"""The corpus pipeline on a small made-up table: what each stage has to drop goes, everything else is packed whole."""

import random

import pytest

import corpus_pipeline
from skyfare.llm.tokens import token_documents, tokenizer_definition
from tests.llm.conftest import DOCS


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randrange(2, 9))) for _ in range(words))


ITEM = prose(0, 40)
CLEAN = {i: prose(i, 60 + i) for i in range(1, 9)}
LONG = prose(99, 60_000)
ROWS = [*CLEAN.items(), (20, LONG), (21, None), (22, ""), (23, "12 !? 34"),
        (30, CLEAN[3]), (3, CLEAN[3]),                                                # a copy, and a repeated row
        (31, CLEAN[4] + " end"),                                                      # all but one word is in document 4
        (40, f"{prose(41, 30)} {ITEM} {prose(42, 30)}")]                              # holds a test item


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """What each stage returned."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "xx" if i % 2 else None, "s", None) for i, t in ROWS], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found, docs = {}, spark.read.parquet(f"{folder}/documents.parquet")
    for name, function in corpus_pipeline.STAGES:
        found[name] = docs = corpus_pipeline.stage(function(spark, docs, folder), f"test-{name}")
    found["run"] = corpus_pipeline.run(spark, folder)
    return found


def ids(df):
    return sorted(row.doc_id for row in df.select("doc_id").collect())


def test_documents_without_a_language_go(stages):
    assert ids(stages["identify_language"]) == sorted(i for i, _ in ROWS if i not in (21, 22, 23))
    assert {row.lang for row in stages["identify_language"].collect()} == {"xx"}


def test_later_copies_lose_their_words(stages):
    texts = {row.doc_id: row.text for row in stages["deduplicate_lines"].collect()}
    assert texts[30] == "" and texts[31] == "end" and texts[3] == CLEAN[3] and texts[20] == LONG


def test_one_of_each_group_stays_and_test_items_go(stages):
    assert ids(stages["drop_near_duplicates"]) == [*CLEAN, 20, 30, 31, 40]
    assert ids(stages["decontaminate"]) == [*CLEAN, 20, 30, 31]
    for name in ("identify_language", "deduplicate_lines", "drop_near_duplicates", "decontaminate"):
        assert stages[name].columns == [column.split()[0] for column in DOCS.split(", ")]


def test_everything_left_is_packed(stages):
    wanted = {row.doc_id: len(row.ids) // 2 for row in token_documents(stages["decontaminate"], 1, tokenizer_definition()).collect()}
    for pieces in (stages["pack"], stages["run"]):
        packed = {}
        for row in pieces.collect():
            packed[row.doc_id] = packed.get(row.doc_id, 0) + len(row.ids) // 4
        assert packed == wanted
