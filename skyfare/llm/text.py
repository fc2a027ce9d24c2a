"""Column expressions on whole texts, for operators that run on built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = r"[\x20\x09-\x0D]+"


def pieces(text: Column, separator: str) -> Column:
    """The non-empty pieces of ``text`` between matches of ``separator``; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), separator), lambda piece: piece != "")


def windows(words: Column, size: int, combine) -> Column:
    """``combine(word, ..., word)`` of every run of ``size`` words.

    ``words`` has to be a column of its own, not an expression: every window
    looks words up in it.
    """
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(0)))
    return F.transform(starts, lambda word, i: combine(word, *[F.get(words, i + k) for k in range(1, size)]))
