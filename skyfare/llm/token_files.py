"""Token ids of a corpus in compact files: Huffman-coded blocks that decode on their own.

A folder of token files holds two Parquet datasets.  ``codebook`` gives the
code length of every id, from which the canonical code follows.  ``blocks``
holds runs of whole documents in ascending ``doc_id`` order:

    shard        number of the file in document order
    position     ids in the shard before the block
    n_tokens     ids in the block
    doc_ids      its documents, in order
    doc_tokens   ids of each document
    checkpoints  bit offset of every 64th id
    payload      the code bits, most significant first
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfare.llm.common import documents, stage
from skyfare.llm.huffman import Codebook, code_lengths, decode_block, encode_block
from skyfare.llm.tokens import id_type, token_documents, tokenizer_definition
from skyfare.session import new_run_dir

MAX_CODE_BITS = 16
BLOCK_TOKENS = 1 << 18

_BLOCKS = pa.schema([("shard", pa.int32()), ("position", pa.int64()), ("n_tokens", pa.int64()),
                     ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
                     ("checkpoints", pa.list_(pa.int64())), ("payload", pa.binary())])
_BLOCKS_DDL = ("shard int, position long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
               "checkpoints array<long>, payload binary")


def _count_ids(coded: DataFrame, kind: str) -> DataFrame:
    """``(id, n)``: how often each id occurs; every task adds up its own part first."""
    schema = pa.schema([("id", pa.int64()), ("n", pa.int64())])

    def run(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            # Many texts at a time, as each count fills an array as long as the vocabulary.
            for start in range(0, batch.num_rows, 2000):
                counts = np.bincount(np.frombuffer(b"".join(batch.column(0).slice(start, 2000).to_pylist()), kind))
                if len(counts) > len(total):
                    total = np.pad(total, (0, len(counts) - len(total)))
                total[:len(counts)] += counts
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], schema=schema)

    return coded.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _encode(symbols: np.ndarray, lengths: np.ndarray, kind: str):
    def run(batches):
        tables = Codebook.of(symbols, lengths).encoding_tables()
        shard, position = TaskContext.get().partitionId(), 0

        def block(doc_ids, texts):
            ids = np.concatenate(texts)
            payload, checkpoints = encode_block(ids, tables)
            rows = [[shard], [position], [len(ids)], [doc_ids], [[len(t) for t in texts]], [checkpoints], [payload]]
            return len(ids), pa.RecordBatch.from_arrays(
                [pa.array(r, f.type) for r, f in zip(rows, _BLOCKS)], schema=_BLOCKS)

        doc_ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                texts.append(np.frombuffer(ids.as_buffer(), kind))
                held += len(texts[-1])
                if held >= BLOCK_TOKENS:
                    n, row = block(doc_ids, texts)
                    yield row
                    position += n
                    doc_ids, texts, held = [], [], 0
        if doc_ids:
            yield block(doc_ids, texts)[1]
    return run


def write_token_files(docs: DataFrame, folder: str, end_id: int, tokenizer: str | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text of ``docs`` and write the ids to ``folder`` in ascending ``doc_id`` order.

    ``end_id`` closes each document; a null or empty text has no other id.
    ``tokenizer`` is the path of a definition file.  Rows that repeat a
    ``doc_id`` follow each other; rows without one come first.  Extra columns
    are ignored, and an empty table gives empty files.  The code is built
    from the counts of all ids, of which the vocabulary bounds the number.
    """
    spark = docs.sparkSession
    definition = tokenizer_definition(tokenizer)
    kind = id_type(definition, end_id)
    coded = stage(token_documents(docs, end_id, definition, id_col, text_col), "token-ids")
    counts = _count_ids(coded, kind).orderBy("id").toPandas()
    symbols = counts["id"].to_numpy(np.int64)
    bits = max(MAX_CODE_BITS, (len(symbols) - 1).bit_length())
    lengths = code_lengths(counts["n"].to_numpy(np.int64), bits)
    spark.createDataFrame(list(zip(symbols.tolist(), lengths.tolist())), "id long, bits long") \
        .coalesce(1).write.parquet(f"{folder}/codebook")
    tie = F.xxhash64("ids")
    (coded.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
     .mapInArrow(_encode(symbols, lengths, kind), _BLOCKS_DDL).write.parquet(f"{folder}/blocks"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, ids)`` per document of a folder written by :func:`write_token_files`.

    ``start`` counts the ids of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    codebook = spark.read.parquet(f"{folder}/codebook").toPandas()
    book = Codebook.of(codebook["id"], codebook["bits"])
    blocks = spark.read.schema(_BLOCKS_DDL).parquet(f"{folder}/blocks")
    # One row per file, however large the corpus.
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def run(batches):
        table = book.decoding_table()
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_block(row["payload"], row["checkpoints"], row["n_tokens"], table, book.max_bits)
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                texts = [ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["position"] + row["base"], pa.int64()),
                     pa.array(texts, pa.binary())], schema=schema)

    return blocks.join(F.broadcast(bases), "shard").mapInArrow(run, "doc_id long, start long, ids binary")


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ``documents`` table as token files and list what the files hold.

    ``(doc_id, start, n_tokens, ids_crc32)`` per document: where its ids
    start in the whole corpus, how many there are, and their checksum.
    """
    folder = new_run_dir(spark, "token-files")
    write_token_files(documents(spark, base_dir), folder, end_id=2)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
