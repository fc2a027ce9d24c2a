"""Format conversations for training, with a loss mask, by Spark expressions only.

A conversation becomes one text::

    <|im_start|>user<|im_sep|>Hello<|im_end|><|im_start|>assistant<|im_sep|>Hi<|im_next|>there<|im_end|>

Neighbouring turns of one role share a message, and ``<|im_next|>`` stands
between their texts.  Control strings that a turn's own text holds are broken
up by a backslash behind their first character, so the formatted text has no
control string but the template's, and every turn can be read back as it was.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """The strings that mark turns, and others that no text may bring into a prompt."""

    start: str = "<|im_start|>"       # before a message's role
    text: str = "<|im_sep|>"          # between its role and its first text
    next: str = "<|im_next|>"         # between its texts
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    learned_role: str = "assistant"   # the loss mask covers the texts of this role

    def __post_init__(self):
        firsts = {control[:1] for control in self.controls}
        if any(len(c) < 2 or "\\" in c or not firsts.isdisjoint(c[1:]) for c in self.controls):
            raise ValueError("a control string needs two characters or more, no backslash, and no control's first character further on")
        if any(a != b and a.startswith(b) for a in self.controls for b in self.controls):
            raise ValueError("no control string may begin with another one")

    @property
    def controls(self) -> list[str]:
        return [self.start, self.text, self.next, self.end, *self.reserved]

    @property
    def _broken(self) -> tuple[str, str]:
        """Patterns of a control string's first character with backslashes behind it, and of what follows them."""
        firsts = "|".join(sorted({re.escape(c[0]) for c in self.controls}))
        return rf"(?:{firsts})\\*", "(?=" + "|".join(re.escape(c[1:]) for c in self.controls) + ")"

    def escape(self, text: Column) -> Column:
        """``text`` with one more backslash within each control string, broken up already or not."""
        head, rest = self._broken
        return F.regexp_replace(text, f"({head}){rest}", r"$1\\")

    def unescape(self, text: Column) -> Column:
        head, rest = self._broken
        return F.regexp_replace(text, rf"({head})\\{rest}", "$1")


def _messages(turns: Column) -> Column:
    """``(role, texts)`` of each run of neighbouring turns with one role."""
    places = F.sequence(F.lit(0), F.size(turns) - 1)
    starts = F.filter(places, lambda i: (i == 0) | (F.get(turns, i)["role"] != F.get(turns, i - 1)["role"]))
    ends = F.concat(F.slice(starts, F.lit(2), F.size(starts)), F.array(F.size(turns)))
    return F.transform(F.arrays_zip(starts.alias("start"), ends.alias("end")), lambda run: F.struct(
        F.get(turns, run["start"])["role"].alias("role"),
        F.transform(F.slice(turns, run["start"] + 1, run["end"] - run["start"]), lambda turn: turn["text"]).alias("texts")))


def _segments(message: Column, template: ChatTemplate) -> Column:
    """A message as ``(text, learned)`` pieces that join to its formatted text."""
    def piece(text, learned):
        return F.struct(text.alias("text"), F.lit(learned).alias("learned"))

    head = F.concat(F.lit(template.start), message["role"], F.lit(template.text))
    learned = F.flatten(F.transform(message["texts"], lambda text, i: F.array(
        piece(F.when(i == 0, head).otherwise(template.next), False), piece(text, True))))
    plain = F.concat(head, F.array_join(message["texts"], template.next), F.lit(template.end))
    return F.when(message["role"] == template.learned_role, F.concat(learned, F.array(piece(F.lit(template.end), False)))) \
        .otherwise(F.array(piece(plain, False)))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``(conv_id, segments)`` for every conversation of ``turns(conv_id, turn, role, text)``.

    The texts of ``segments`` join to the formatted conversation, and
    ``learned`` tells those under the loss mask: each text of the learned role,
    without the template's strings.

    Turns stand in the order of ``turn``, ties in that of role and text, those
    without a number first.  A null role or text counts as empty.  Repeated
    rows are turns of their own, rows without a ``conv_id`` make up one
    conversation, extra columns are ignored, and an empty table gives no rows.
    A conversation is one row, so it has to fit in memory, whatever its length.
    """
    role, text = (template.escape(F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in ("role", "text"))
    return (turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text")).alias("entry"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("turns"))
            .select("conv_id", _messages(F.col("turns")).alias("messages"))
            .select("conv_id", F.flatten(F.transform("messages", lambda m: _segments(m, template))).alias("segments")))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The ``(role, text)`` of every turn, read back from a formatted conversation."""
    def parts(message):
        at = F.instr(message, template.text)
        return F.struct(template.unescape(F.substring(message, F.lit(len(template.start) + 1), at - len(template.start) - 1)).alias("role"),
                        F.substring(message, at + len(template.text), F.length(message)).alias("texts"))

    def turns(message):
        return F.transform(F.split(message["texts"], re.escape(template.next)), lambda text: F.struct(
            message["role"].alias("role"), template.unescape(text).alias("text")))

    # Each message is cut once, before its texts are gone through.
    messages = F.transform(F.filter(F.split(formatted, re.escape(template.end)), lambda message: message != ""), parts)
    return F.flatten(F.transform(messages, turns))


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What each formatted conversation holds, read back from it: its turns, and the text under the loss mask.

    ``turns_sha256`` digests each turn's role and text with a line feed behind
    both; ``loss_sha256`` and ``loss_chars`` are of the learned texts in a row.
    """
    joined = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    learned = F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: template.unescape(s["text"]))
    read = format_conversations(turns, template).select(
        "conv_id", joined.alias("formatted"), F.array_join(learned, "").alias("loss")) \
        .select("conv_id", "formatted", "loss", read_turns(F.col("formatted"), template).alias("turns"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
