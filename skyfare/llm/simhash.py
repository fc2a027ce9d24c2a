"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A document's 64-bit fingerprint is the bitwise majority of its shingle
hashes.  Every distinct fingerprint gets a row of Hamming distances to many
fixed reference fingerprints (pivots).  By the triangle inequality two
fingerprints within ``max_bits`` of each other differ by at most ``max_bits``
in every entry of that row, so a pair with a larger difference anywhere is
discarded before its own distance is computed.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.llm.common import documents, stage
from skyfare.llm.components import connected_components

HASH_SEED = 42
PIVOTS = 24          # reference fingerprints; eight distances fit one long
BUCKET_PAIRS = 64    # buckets up to this size are compared pair by pair
_ROWS = 1 << 20


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of ``text`` as a signed 64-bit integer; zero for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    n = len(words) - k + 1
    counts = np.zeros(64, np.int64)
    for start in range(0, n, _ROWS):
        part = words[start:start + _ROWS + k - 1]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED)
                              for s in zip(*(part[i:] for i in range(k)))), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        # Up to 255 rows add up in a byte each.
        sums = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8)
        counts += sums.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``(doc_id, version, fp)`` for every row of ``docs``, computed without a shuffle.

    ``version`` is the text's XXH64, which tells rows with the same id apart.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("version", pa.int64()), ("fp", pa.int64())])
    text = F.col(text_col).cast("string")

    def run(batches):
        for batch in batches:
            found = [fingerprint(t, shingle_words) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.int64())], schema=schema)

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("version"), text.alias("text"))
            .mapInArrow(run, "doc_id long, version long, fp long"))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _pivot_table(fp: Column) -> list[Column]:
    """Hamming distances to the pivots, eight packed into each column ``p0``, ``p1``, ..."""
    pivots = [_signed(xxhash.xxh64_intdigest(f"pivot {i}")) for i in range(PIVOTS)]
    return [sum((F.shiftleft(F.bit_count(fp.bitwiseXOR(F.lit(p))).cast("long"), 8 * j)
                 for j, p in enumerate(pivots[i:i + 8])), F.lit(0).cast("long")).alias(f"p{i // 8}")
            for i in range(0, PIVOTS, 8)]


def _within_pivots(max_bits: int) -> str:
    """Whether rows ``x`` and ``y`` differ by at most ``max_bits`` in every pivot distance."""
    entry = "((shiftright({row}.p{i}, {j}) & 255))"
    return " AND ".join(
        f"abs({entry.format(row='x', i=i, j=8 * j)} - {entry.format(row='y', i=i, j=8 * j)}) <= {max_bits}"
        for i in range(PIVOTS // 8) for j in range(8))


def _bucket_masks(max_bits: int) -> list[int]:
    """Masks of which at least one leaves any two fingerprints within ``max_bits`` equal.

    The bits are cut into ``max_bits + 3`` blocks.  So few differing bits
    leave three blocks equal; there is a mask for each choice of three.
    """
    edges = np.linspace(0, 64, max_bits + 4).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, 3)]


def _flips(most: int) -> list[int]:
    """Masks that flip up to ``most`` of the 64 bits."""
    return [_signed(sum(1 << b for b in bits)) for n in range(most + 1) for bits in combinations(range(64), n)]


def fingerprint_links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints of ``distinct(fp)`` within ``max_bits`` bits.

    Fingerprints meet in buckets of equal blocks.  Small buckets are compared
    pair by pair: pivot table first, then the exact distance.  A crowded
    bucket would yield a number of pairs that grows with its square, so its
    members meet at shared neighbours instead: two fingerprints are within
    2h bits if and only if flipping up to h bits of each can give one value.
    Each such value links its fingerprints to one of them, which joins the
    same groups with a number of rows in proportion to the fingerprints.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3")
    table = distinct.select("fp", *_pivot_table(F.col("fp")))
    masks = F.array(*[F.struct(F.lit(i).alias("m"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("v"))
                      for i, m in enumerate(_bucket_masks(max_bits))])
    packed = [f"p{i}" for i in range(PIVOTS // 8)]
    members = (table.select("fp", *packed, F.explode(masks).alias("k"))
               .select(F.col("k.m").alias("m"), F.col("k.v").alias("v"), "fp", *packed))
    shared = members.groupBy("m", "v").agg(F.count("*").alias("n")).where("n > 1")
    met = stage(members.join(shared, ["m", "v"]), "simhash-buckets")

    small = met.where(F.col("n") <= BUCKET_PAIRS)
    pairs = (small.alias("x").join(small.alias("y"), F.expr(
                 f"x.m = y.m AND x.v = y.v AND x.fp < y.fp AND {_within_pivots(max_bits)} "
                 f"AND bit_count(x.fp ^ y.fp) <= {max_bits}"))
             .select(F.col("x.fp").alias("a"), F.col("y.fp").alias("b")))

    crowded = met.where(F.col("n") > BUCKET_PAIRS).select("fp").distinct()
    half = max_bits // 2
    near = _flips(half)
    far = _flips(half + max_bits % 2)[len(near):]      # for an odd distance one side flips a bit more
    flips = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(i < len(near)).alias("near"))
                      for i, x in enumerate(near + far)])
    around = crowded.select("fp", F.explode(flips).alias("f")).select(
        F.col("fp").bitwiseXOR(F.col("f.x")).alias("at"), "fp", "f.near")
    # One value has at most as many fingerprints around it as there are flips.
    stars = (around.groupBy("at").agg(F.min(F.when(F.col("near"), F.col("fp"))).alias("a"),
                                      F.collect_set("fp").alias("fps"))
             .where("a IS NOT NULL AND size(fps) > 1")
             .select("a", F.explode("fps").alias("b")).where("a <> b"))
    return pairs.union(stars)


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int) -> DataFrame:
    """``(doc_id, version, fp, component, component_id)`` per row of ``docs``; ``component`` is the group's own fingerprint.

    Two groups can have the same ``component_id`` if rows with different texts repeat an id.
    """
    fps = stage(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    distinct = stage(fps.groupBy("fp").agg(F.min("doc_id").alias("least")), "simhash")
    component = connected_components(fingerprint_links(distinct.select("fp"), max_bits))
    linked = distinct.join(component.withColumnRenamed("node", "fp"), "fp")
    names = linked.groupBy("component").agg(F.min("least").alias("linked_id"))
    names = linked.select("fp", "component").join(names, "component").select("fp", "component", "linked_id")
    by_fp = distinct.join(names, "fp", "left").select(
        "fp", F.coalesce("component", "fp").alias("component"),
        F.when(F.col("component").isNotNull(), F.col("linked_id")).otherwise(F.col("least")).alias("component_id"))
    return fps.join(by_fp, "fp").select("doc_id", "version", "fp", "component", "component_id")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per row of ``docs``.

    Words are what ASCII white space separates, A-Z lower-cased; a text of
    fewer words than a shingle is hashed whole.  Texts that are null, empty
    or blank have fingerprint zero and are linked like any other.  Documents
    whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the least ``doc_id`` that links reach.  Repeated rows
    each get their row.  Rows without an id count as members but name a group
    only when it has no id at all, which leaves ``component_id`` null.  Extra
    columns are ignored; an empty table gives an empty result.
    """
    return _grouped(docs, id_col, text_col, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the least ``doc_id``.

    Repeated rows of that document shrink to one.  Rows that share an id but
    are no near-duplicates are different documents.  Documents without an id
    cannot be told apart and stay.
    """
    version = "_".join(["version", *docs.columns])      # longer than any column's name, so none has it
    groups = _grouped(docs, "doc_id", "text", shingle_words, max_bits)
    kept = (groups.where("doc_id = component_id").groupBy("component")
            .agg(F.min(F.struct("doc_id", "version")).alias("k")).select("k.doc_id", F.col("k.version").alias(version)))
    named = (docs.withColumn(version, F.xxhash64(F.col("text").cast("string")))
             .join(kept, ["doc_id", version], "left_semi").dropDuplicates(["doc_id", version]))
    return named.select(docs.columns).union(docs.where("doc_id IS NULL"))


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: three-word shingles, two bits apart at most."""
    return near_duplicate_groups(documents(spark, base_dir))
