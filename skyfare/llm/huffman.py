"""Canonical Huffman codes of limited length, and their bit streams, on NumPy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CHECKPOINT = 64    # symbols between two recorded bit offsets


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Bits per symbol of the best prefix code without codes over ``max_bits`` (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << max_bits:
        raise ValueError(f"{n} symbols do not fit in codes of {max_bits} bits")
    order = np.argsort(counts, kind="stable")
    leaves = np.asarray(counts, np.int64)[order]
    packages = np.empty(0, np.int64)
    levels = []
    for _ in range(max_bits):
        merged = np.concatenate([leaves, packages])
        at = np.argsort(merged, kind="stable")
        levels.append(at < n)
        packages = merged[at][:len(at) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(n, np.int64)
    take = 2 * n - 2
    for is_leaf in reversed(levels):
        chosen = int(is_leaf[:take].sum())
        lengths[:chosen] += 1
        take = 2 * (take - chosen)
    found = np.empty(n, np.int64)
    found[order] = lengths
    return found


@dataclass(frozen=True)
class Codebook:
    """A canonical code: symbols in order of code length, then value, have ascending codes."""

    symbols: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, symbols, lengths) -> Codebook:
        symbols, lengths = np.asarray(symbols, np.int64), np.asarray(lengths, np.int64)
        order = np.lexsort((symbols, lengths))
        return cls(symbols[order], lengths[order])

    @property
    def max_bits(self) -> int:
        return int(self.lengths.max(initial=1))

    def encoding_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Code and length of each symbol, indexed by symbol."""
        spans = 1 << (self.max_bits - self.lengths)
        codes = (np.cumsum(spans) - spans) >> (self.max_bits - self.lengths)
        size = int(self.symbols.max(initial=0)) + 1
        code, length = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        code[self.symbols], length[self.symbols] = codes, self.lengths
        return code, length

    def decoding_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Symbol and length that each possible run of ``max_bits`` bits starts with."""
        spans = 1 << (self.max_bits - self.lengths)
        symbol, length = np.repeat(self.symbols, spans), np.repeat(self.lengths, spans)
        rest = (1 << self.max_bits) - len(symbol)      # a lone symbol leaves half the table unused
        return np.pad(symbol, (0, rest)).astype(np.uint32), np.pad(length, (0, rest)).astype(np.int64)


def encode_block(ids: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> tuple[bytes, np.ndarray]:
    """The bit stream of ``ids``, and the bit offset of every ``CHECKPOINT``-th of them."""
    code, length = tables[0][ids], tables[1][ids]
    ends = np.cumsum(length)
    starts = ends - length
    word = (starts >> np.uint64(5)).astype(np.int64)
    # A code starts in one 32-bit word and may run into the next.
    placed = code << (np.uint64(64) - length - (starts & np.uint64(31)))
    first = np.flatnonzero(np.diff(word, prepend=-1))
    sums = np.bitwise_or.reduceat(placed, first)
    words = np.zeros(int(word[-1]) + 3, np.uint32)
    words[word[first]] |= (sums >> np.uint64(32)).astype(np.uint32)
    words[word[first] + 1] |= (sums & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    return words.astype(">u4").tobytes(), starts[::CHECKPOINT].astype(np.int64)


def decode_block(payload: bytes, checkpoints: np.ndarray, count: int,
                 table: tuple[np.ndarray, np.ndarray], max_bits: int) -> np.ndarray:
    """The ``count`` ids of a block, decoded from all its checkpoints side by side."""
    words = np.frombuffer(payload, ">u4").astype(np.uint64)
    pairs = (words[:-1] << np.uint64(32)) | words[1:]
    symbol, length = table
    at = np.array(checkpoints, np.int64)
    found = np.empty((CHECKPOINT, len(at)), np.uint32)
    last = len(pairs) - 1
    for step in range(CHECKPOINT):
        shift = (64 - max_bits - (at & 31)).astype(np.uint64)
        # The last lane may run past the end; what it finds there is cut off.
        bits = ((pairs[np.minimum(at >> 5, last)] >> shift) & np.uint64((1 << max_bits) - 1)).astype(np.int64)
        found[step] = symbol[bits]
        at += length[bits]
    return found.T.reshape(-1)[:count]
