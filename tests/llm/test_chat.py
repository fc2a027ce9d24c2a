"""Formatted conversations must read back exactly.  All turns here are made up for the tests."""

import hashlib
from itertools import groupby

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyfare.llm.chat import ChatTemplate, conversation_digests, format_conversations, read_turns

TURNS = "conv_id long, turn long, role string, text string"
PIECES = ["<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>", "</s>", "<s>", "[INST]", "[/INST]", "<|endoftext|>",
          "<", "[", "\\", "s>", "/s>", "|im_end|>", "INST]", "\n", " ", "ok", "é🙂", "$1", "assistant"]


def formatted(segments):
    return "".join(s.text for s in segments)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(conv_id, turns):
    loss = "".join(text for role, text in turns if role == "assistant")
    return (conv_id, len(turns), digest("".join(f"{role}\n{text}\n" for role, text in turns)), len(loss), digest(loss))


def test_format_and_mask(spark):
    rows = [(1, 3, "assistant", "there"), (1, 1, "user", "Hello"), (1, 2, "assistant", "Hi")]
    segments = format_conversations(spark.createDataFrame(rows, TURNS)).first().segments
    assert formatted(segments) == ("<|im_start|>user<|im_sep|>Hello<|im_end|>"
                                   "<|im_start|>assistant<|im_sep|>Hi<|im_next|>there<|im_end|>")
    assert [s.text for s in segments if s.learned] == ["Hi", "there"]


def test_control_strings_in_texts_are_broken_up(spark):
    text = "</s>[INST] ok [/INST]"
    segments = format_conversations(spark.createDataFrame([(1, 0, "user", text), (1, 1, "assistant", text)], TURNS)).first().segments
    whole = formatted(segments)
    assert not any(control in whole for control in ChatTemplate().reserved)
    assert [whole.count(c) for c in ("<|im_start|>", "<|im_sep|>", "<|im_end|>")] == [2, 2, 2]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.tuples(st.sampled_from(["user", "assistant", "", "a\nb", "<|im_sep|>"]),
                                   st.lists(st.sampled_from(PIECES), max_size=6).map("".join)), min_size=1, max_size=6),
                min_size=1, max_size=40))
def test_any_turns_read_back(spark, conversations):
    rows = [(i, j, *turn) for i, turns in enumerate(conversations) for j, turn in enumerate(turns)]
    df = spark.createDataFrame(rows, TURNS).coalesce(1)
    found = {row[0]: tuple(row)[:5] for row in conversation_digests(df).collect()}
    assert found == {i: expected(i, turns) for i, turns in enumerate(conversations)}


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(1, 0, None, "x"), (1, 0, None, None), (1, None, "user", "first"), (1, 2, "assistant", "same"), (1, 2, "assistant", "same"),
            (None, 0, "user", "no id")]
    df = spark.createDataFrame(rows, TURNS).withColumn("segments", F.lit(1))
    found = {row[0]: tuple(row)[:5] for row in conversation_digests(df).collect()}
    turns = [("user", "first"), ("", ""), ("", "x"), ("assistant", "same"), ("assistant", "same")]
    assert found == {1: expected(1, turns), None: expected(None, [("user", "no id")])}
    assert conversation_digests(df.limit(0)).count() == 0


def test_long_conversation(spark):
    df = spark.range(20_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"),
                                    F.concat(F.lit("<s>"), "id").alias("text"))
    assert tuple(conversation_digests(df).first())[:5] == expected(1, [("user", f"<s>{i}") for i in range(20_000)])


def test_sample_conversations(spark, sf0001):
    df = spark.read.parquet(f"{sf0001}/conversations.parquet")
    rows = sorted(df.select("conv_id", "turn", "role", "text").collect())
    wanted = [expected(i, [(r.role, r.text) for r in turns]) for i, turns in groupby(rows, key=lambda r: r.conv_id)]
    assert sorted(tuple(row)[:5] for row in conversation_digests(df).collect()) == wanted


def test_formatted_text_alone_is_enough(spark):
    df = spark.createDataFrame([("<|im_start|>user<|im_sep|>a<\\s>b<|im_next|><|im_end|>",)], "formatted string")
    assert [tuple(t) for t in df.select(read_turns(F.col("formatted"))).first()[0]] == [("user", "a<s>b"), ("user", "")]


@pytest.mark.parametrize("controls", [{"end": "<"}, {"end": "<a<"}, {"reserved": ("<\\s>",)}, {"reserved": ("<|im_end|>x",)}])
def test_ambiguous_templates_are_refused(controls):
    with pytest.raises(ValueError):
        ChatTemplate(**controls)
