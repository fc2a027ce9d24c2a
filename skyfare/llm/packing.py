"""Pack documents into fixed-length token sequences, similar documents next to each other.

Each document's hashed word vector is projected to a point in four
dimensions.  Sorting by the point's position on a Hilbert curve puts
documents with similar words close together; sequences are then filled along
the curve.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.llm.common import documents, stage
from skyfare.llm.tokens import id_type, token_documents, tokenizer_definition

VECTOR_SIZE = 256
DIMENSIONS = 4
AXIS_BITS = 15      # 4 x 15 bits make a key that fits a long
SEED = 42

_PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position of each point (a row of integers below ``2**bits``) on the Hilbert curve."""
    axes = [column.astype(np.int64) for column in points.T]
    steps = [1 << b for b in range(bits - 1, 0, -1)]
    for q in steps:
        for i in range(len(axes)):
            high = (axes[i] & q) != 0
            swap = np.where(high, 0, (axes[0] ^ axes[i]) & (q - 1))
            axes[i] = axes[i] ^ swap
            if i:
                axes[0] = axes[0] ^ swap
            axes[0] = np.where(high, axes[0] ^ (q - 1), axes[0])
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros_like(axes[0])
    for q in steps:
        turn = np.where(axes[-1] & q, turn ^ (q - 1), turn)
    keys = np.zeros_like(turn)
    for b in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | (((axis ^ turn) >> b) & 1)
    return keys


def curve_keys(documents_ids: list[np.ndarray]) -> np.ndarray:
    """Hilbert keys of documents given by their token ids."""
    rng = np.random.default_rng(SEED)
    projection = rng.standard_normal((VECTOR_SIZE, DIMENSIONS))
    vectors = np.zeros((len(documents_ids), VECTOR_SIZE))
    for row, ids in zip(vectors, documents_ids):
        buckets = (ids.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(24)     # multiplicative hashing to 8 bits
        row[:] = np.sqrt(np.bincount(buckets, minlength=VECTOR_SIZE))
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    scaled = np.clip((vectors @ projection + 4) / 8, 0, 1)           # four standard deviations each way
    return hilbert_keys((scaled * ((1 << AXIS_BITS) - 1)).astype(np.int64), AXIS_BITS)


def fill_sequences(texts: Iterable[tuple[int, np.ndarray]], length: int) -> Iterator[list[tuple]]:
    """Cut a stream of ``(doc_id, ids)`` into sequences, lists of ``(doc_id, start, ids, doc_tokens)``.

    All are full but the last ones: what remains at the end is cut into
    sequences whose lengths are powers of two, so nothing needs padding.
    """
    sequence, held = [], 0
    for doc_id, ids in texts:
        start = 0
        while start < len(ids):
            part = ids[start:start + length - held]
            sequence.append((doc_id, start, part, len(ids)))
            start += len(part)
            held += len(part)
            if held == length:
                yield sequence
                sequence, held = [], 0
    while held:
        room = size = 1 << (held.bit_length() - 1)
        full, rest = [], []
        for doc_id, start, ids, total in sequence:
            if room:
                full.append((doc_id, start, ids[:room], total))
            if len(ids) > room:
                rest.append((doc_id, start + room, ids[room:], total))
            room = max(0, room - len(ids))
        yield full
        sequence, held = rest, held - size


def _fill(length: int, kind: str):
    def run(batches):
        texts = ((doc_id, np.frombuffer(ids.as_buffer(), kind)) for batch in batches
                 for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1)))
        sequence_id = TaskContext.get().partitionId() << 33
        rows = []

        def flush():
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)

        for sequence in fill_sequences(texts, length):
            offset = 0
            for doc_id, start, ids, total in sequence:
                rows.append((doc_id, start, ids.astype("<u4").tobytes(), total, sequence_id, offset))
                offset += len(ids)
            sequence_id += 1
            if len(rows) >= 1000:
                yield flush()
                rows = []
        if rows:
            yield flush()
    return run


def pack_documents(docs: DataFrame, end_id: int, length: int = 2048, tokenizer: str | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Sequences of up to ``length`` tokens that hold all of ``docs``, one row per piece of a document.

    ``(doc_id, start, ids, doc_tokens, sequence_id, offset)``: the piece's
    first token within its document, its ids (little-endian unsigned 32-bit
    integers), the document's length, and its place.  ``end_id`` closes every
    document; a null or empty text has no other token.  Repeated rows are
    packed each.  Extra columns are ignored; an empty table gives no rows.
    """
    if length & (length - 1):
        raise ValueError("length must be a power of two")
    definition = tokenizer_definition(tokenizer)
    kind = id_type(definition, end_id)
    keyed = stage(token_documents(docs, end_id, definition, id_col, text_col, keys=curve_keys), "packing")
    # The id behind the key lets a crowd of equal documents spread over several tasks.
    return (keyed.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
            .select("doc_id", "ids").mapInArrow(
                _fill(length, kind), "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"))


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    return piece_index(pack_documents(documents(spark, base_dir), end_id=1))


def piece_index(pieces: DataFrame) -> DataFrame:
    """Pieces with the number and checksum of their ids in place of the ids."""
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
