"""Secrets in texts: known formats, and strings too random to be words.

Formats are found by pattern.  Other candidates are long runs of letters and
digits: a window slides over each, and the counts of its characters, updated
by the one that enters and the one that leaves, give its Shannon entropy.
Every character class has its own threshold.  Runs on the allow-list are
passed over.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.llm.common import documents

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_SECRET = 6

# Formats in the order in which spans with the same start are listed.
FORMATS = {"assign": ASSIGNMENT, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}


@dataclass(frozen=True)
class CharacterClass:
    """Runs of one alphabet, and the entropy in bits from which a window of them counts as random."""

    name: str
    candidates: str
    alphabet: str
    min_bits: float


def _whole_run(letters: str) -> str:
    """Runs of ``letters`` and digits that other letters do not continue; glued words have no digit between letters."""
    return (f"(?<![A-Za-z0-9])(?=[{letters}0-9]{{{WINDOW},}}(?![A-Za-z0-9]))"
            f"[{letters}0-9]*[{letters}][0-9]+[{letters}][{letters}0-9]*")


# Windows over a smaller alphabet have less entropy.  Of random keys as long as a window, about 1 in 100 falls below
# the threshold of its class for a-z0-9, and for the 32 characters A-Z2-7 that encoded keys often use.
WINDOW = 24
CLASSES = (
    CharacterClass("random_hex", f"[0-9A-Fa-f]{{{WINDOW},}}", "0123456789abcdef", 3.0),
    CharacterClass("random_lower", _whole_run("a-z"), "abcdefghijklmnopqrstuvwxyz0123456789", 3.6),
    CharacterClass("random_upper", _whole_run("A-Z"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 3.5),
    CharacterClass("random_text", f"[A-Za-z0-9+/_-]{{{WINDOW},}}",
                   "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", 4.0),
)

# Runs that hold one of these are placeholders or sequences, not secrets.
ALLOWED = ("(?i)example", "(?i)placeholder", "(?i)x{8}", "(?i)abcdefgh", "12345678")


def _matches(text: Column, pattern: str) -> Column:
    """``(start, end, found)`` of every match, in code points, from the lengths of matches and what lies between."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("between"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    none = F.array().cast("array<struct<start:bigint,end:bigint,found:string>>")

    def add(state, part):
        start = state["at"] + F.length(part["between"])
        end = start + F.length(F.coalesce(part["found"], F.lit("")))
        span = F.struct(start.alias("start"), end.alias("end"), part["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"))
    spans = F.aggregate(parts, start, add, lambda state: state["spans"])
    # What follows the last match has none of its own.
    return F.when(text.rlike(pattern), F.filter(spans, lambda s: s["found"].isNotNull())).otherwise(none)


def _labelled(spans: Column, kind: str, order: int) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("rank"),
                                                 s["end"].alias("end"), F.lit(kind).alias("kind")))


def _random_part(run: Column, kind: CharacterClass) -> Column:
    """``(first, last)``: the starts of the first and last window of ``run`` whose entropy reaches the threshold.

    With n characters in the window and c of each kind, the entropy is
    log2(n) - sum(c * log2(c)) / n, and a step changes two terms of the sum.
    """
    most = WINDOW * (log2(WINDOW) - kind.min_bits) + 1e-9
    letters = F.lower(run) if kind.alphabet == kind.alphabet.lower() else run

    def slot(at):
        return F.position(F.substr(letters, at, F.lit(1)), F.lit(kind.alphabet)) - 1

    def term(count):
        return F.when(count > 0, count * F.log2(count)).otherwise(0.0)

    def step(state, at):
        entering, leaving = slot(at), F.when(at > WINDOW, slot(at - WINDOW)).otherwise(-1)
        left = F.coalesce(F.get(state["counts"], leaving), F.lit(0))
        met = F.get(state["counts"], entering) - (entering == leaving).cast("int")
        total = (state["total"] + F.when(leaving >= 0, term(left - 1) - term(left)).otherwise(0.0)
                 + term(met + 1) - term(met))
        counts = F.transform(state["counts"], lambda count, i: count + (i == entering).cast("int")
                             - (i == leaving).cast("int"))
        here = F.when((at >= WINDOW) & (total <= most), at - WINDOW)
        return F.struct(counts.alias("counts"), total.alias("total"),
                        F.coalesce(state["first"], here).alias("first"), F.coalesce(here, state["last"]).alias("last"))

    start = F.struct(F.array_repeat(F.lit(0), len(kind.alphabet)).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))
    return F.aggregate(F.sequence(F.lit(1), F.length(run)), start, step,
                       lambda state: F.struct(state["first"].alias("first"), state["last"].alias("last")))


def _random_spans(text: Column, kind: CharacterClass) -> Column:
    mixed = F.filter(_matches(text, kind.candidates), lambda s: s["found"].rlike("[0-9]") & s["found"].rlike("[A-Za-z]")
                     & ~s["found"].rlike("|".join(ALLOWED)))
    parts = F.transform(mixed, lambda s: F.struct(s["start"].alias("start"), _random_part(s["found"], kind).alias("part")))
    return F.transform(F.filter(parts, lambda s: s["part"]["first"].isNotNull()), lambda s: F.struct(
        (s["start"] + s["part"]["first"]).alias("start"),
        (s["start"] + s["part"]["last"] + WINDOW).alias("end"), F.lit("").alias("found")))


def _apart(spans: Column, others: Column) -> Column:
    """The ``spans`` that overlap none of ``others``."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, formats, random)`` for every row of ``docs``.

    Both are arrays of ``(start, rank, end, kind)`` in order of start:
    ``formats`` has what the known formats match, ``random`` the high-entropy
    parts that no format covers.  Positions count code points and ends are
    exclusive.  Null and empty texts have no spans.  Repeated rows are
    searched each, extra columns are ignored, and an empty table gives no rows.
    """
    text = F.col("text")
    assigned = F.filter(_matches(text, FORMATS["assign"]), lambda s: F.length(
        F.regexp_extract(s["found"], FORMATS["assign"], 2)) >= MIN_SECRET)
    known = [_labelled(assigned if kind == "assign" else _matches(text, pattern), kind, i)
             for i, (kind, pattern) in enumerate(FORMATS.items())]
    random = [_labelled(_random_spans(text, kind), kind.name, len(FORMATS) + i) for i, kind in enumerate(CLASSES)]
    found = (docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
             .select("doc_id", F.sort_array(F.concat(*known)).alias("formats"), *[r.alias(k.name) for r, k in zip(random, CLASSES)]))
    names = ["formats", *[kind.name for kind in CLASSES]]
    spans = [_apart(F.col(name), F.concat(*names[:i])) for i, name in enumerate(names) if i]
    return found.select("doc_id", "formats", F.sort_array(F.concat(*spans)).alias("random"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every row of the ``documents`` table: counts by format, a digest of those spans, and all spans."""
    kinds = F.transform("formats", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in FORMATS]
    return find_secrets(documents(spark, base_dir)).select(
        "doc_id", *counts, F.sha2(_listed(F.col("formats")), 256).alias("base_sha256"),
        _listed(F.sort_array(F.concat("formats", "random"))).alias("spans"))
