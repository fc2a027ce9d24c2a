import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyfare.llm import huffman, packing, token_files
from skyfare.llm.tokens import TOKENIZER_FILE

TEXTS = ["Hello wörld's 42 foo!", None, "", " \n\t", "# # #", "A<|endoftext|>b", "A<|ENDOFTEXT|>b", "İstanbul Σς 한국 é\x85x", "word " * 5000]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


@pytest.mark.parametrize("counts", [[5], [1, 1], [1, 1, 2, 3, 5, 8, 13, 21, 34], [7] * 8, list(range(1, 200))])
def test_code_lengths_fill_the_code_space_within_the_limit(counts):
    bits = max(4, (len(counts) - 1).bit_length())
    lengths = huffman.code_lengths(np.array(counts), bits)
    assert lengths.max() <= bits
    assert len(counts) == 1 or sum(2.0 ** -lengths) == 1


def test_unlimited_lengths_cost_as_much_as_merging_the_two_rarest():
    counts = [1, 1, 2, 3, 5, 8, 13, 21, 34]
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        a, b, *heap = heap
        cost += a + b
        heap = sorted([*heap, a + b])
    assert (huffman.code_lengths(np.array(counts), 16) * counts).sum() == cost


@pytest.mark.parametrize("n", [1, 63, 64, 65, 5000])
@pytest.mark.parametrize("vocabulary", [1, 2, 3000])
def test_blocks_decode_to_what_was_encoded(n, vocabulary):
    ids = (np.random.default_rng(n).pareto(1, n) * 5).astype(np.int64) % vocabulary
    symbols, counts = np.unique(ids, return_counts=True)
    book = huffman.Codebook.of(symbols, huffman.code_lengths(counts, 16))
    payload, checkpoints = huffman.encode_block(ids, book.encoding_tables())
    assert np.array_equal(huffman.decode_block(payload, checkpoints, n, book.decoding_table(), book.max_bits), ids)


def test_token_files_round_trip(spark, make_docs, plain_ids, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 20)
    docs = make_docs([(100 - i, t) for i, t in enumerate(TEXTS)]).withColumn("ids", F.lit("extra"))
    token_files.write_token_files(docs, str(tmp_path / "f"), end_id=2)
    rows = token_files.read_token_files(spark, str(tmp_path / "f")).orderBy("doc_id").collect()
    start = 0
    for row, i in zip(rows, reversed(range(len(TEXTS))), strict=True):
        assert (row.doc_id, row.start) == (100 - i, start)
        assert np.frombuffer(row.ids, "<u4").tolist() == [*plain_ids[i], 2]
        start += len(plain_ids[i]) + 1
    token_files.write_token_files(make_docs([]), str(tmp_path / "none"), end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
    odd = make_docs([(None, "a"), (3, "b"), (3, "b"), (None, None)])
    token_files.write_token_files(odd, str(tmp_path / "odd"), end_id=2)
    rows = token_files.read_token_files(spark, str(tmp_path / "odd")).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, None, 3, 3]


def test_reading_moves_no_blocks(spark, make_docs, tmp_path):
    token_files.write_token_files(make_docs(TEXTS), str(tmp_path / "f"), end_id=2)
    settings = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for name in settings:      # as if the blocks' positions were of unknown size
        spark.conf.set(name, "-1")
    try:
        plan = token_files.read_token_files(spark, str(tmp_path / "f"))._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_hilbert_neighbours_are_one_step_apart():
    for dims, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
        keys = packing.hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_every_token_is_packed_once(make_docs, plain_ids):
    docs = make_docs([*enumerate(TEXTS), (None, "x y"), (3, "again")]).withColumn("curve", F.lit(1))
    rows = packing.pack_documents(docs, end_id=1, length=64).collect()
    sequences, texts = {}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(ids)))
        texts.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, ids))
    for pieces in sequences.values():
        end = 0
        for offset, n in sorted(pieces):
            assert offset == end
            end += n
        assert end <= 64 and end & (end - 1) == 0
    for i, ids in enumerate(plain_ids):
        assert sum((p for _, p in sorted(texts[i, len(ids) + 1])), []) == [*ids, 1]
    assert (None, 3) in texts and packing.pack_documents(make_docs([]), end_id=1).count() == 0
    index = packing.piece_index(packing.pack_documents(make_docs(["x"]), end_id=1)).first()
    assert (index.length, index.doc_tokens, index.start) == (2, 2, 0)


def test_piece_checksum(make_docs, plain_ids):
    row = packing.piece_index(packing.pack_documents(make_docs(TEXTS[:1]), end_id=1, length=2048)).orderBy("start").first()
    assert row.ids_crc32 == zlib.crc32(np.array([*plain_ids[0], 1][:row.length], "<u4").tobytes())
