"""Token ids of whole texts by a tokenizer definition of the ``tokenizers`` library."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path
from string import ascii_lowercase, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_WORDS = 300_000       # words a worker remembers, in some 50 MB; later ones are encoded each time
_PUNCTUATION = punctuation.encode()

# Spark gives out the cores; threads of a task's own would take others'.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")


def tokenizer_definition(path: str | None = None) -> str:
    """The definition file's text, read once where the job starts, so that executors need no copy.

    ``path`` defaults to the file ``word_bpe_49k.json`` in the folder that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)).read_text(encoding="utf-8")


@lru_cache(maxsize=2)
def encoder(definition: str) -> WordEncoder:
    """One encoder, and one cache of words, per worker process."""
    return WordEncoder(definition)


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words seen before.

    For tokenizers whose ids never span ASCII white space, as when the
    pre-tokenizer drops it: a text's ids are then its words' ids in a row.
    """

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self.largest_id = max(tokenizer.get_vocab().values())
        self._ignores_case = tokenizer.encode("AB Z").ids == tokenizer.encode("ab z").ids
        self._special = [t.content.lower().encode() for t in tokenizer.get_added_tokens_decoder().values()]
        self._ids_of = _WordIds(tokenizer).__getitem__

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids (unsigned 32-bit) of each text; none for a null text."""
        return [np.frombuffer(b"".join(map(self._ids_of, self._folded((text or "").encode("utf-8")).split())), np.uint32)
                for text in texts]

    def _folded(self, data: bytes) -> bytes:
        """``data`` in lower case where that changes no id: fewer words to remember."""
        lower = data.lower() if self._ignores_case else data
        return data if any(special in lower for special in self._special) else lower


class _WordIds(dict):
    """Ids of words, as bytes; a word that is not there yet is encoded when it is looked up."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        # Where normalizer and pre-tokenizer leave a word of small letters as it is, its ids are the model's alone.
        pre_tokenizer, normalizer = tokenizer.pre_tokenizer, tokenizer.normalizer
        whole = normalizer.normalize_str(ascii_lowercase) if normalizer else ascii_lowercase
        split = pre_tokenizer.pre_tokenize_str(whole) if pre_tokenizer else []
        self._model = tokenizer.model if [piece for piece, _ in split] == [ascii_lowercase] else None

    def __missing__(self, word: bytes) -> bytes:
        if self._model and word.isalpha() and word.islower():
            ids = array("I", [token.id for token in self._model.tokenize(word.decode())]).tobytes()
        else:
            stem = word.rstrip(_PUNCTUATION)
            if self._model and stem != word and stem.isalpha():
                # Letters and the punctuation behind them are pieces of their own.
                ids = self[stem] + self[word[len(stem):]]
            else:
                ids = array("I", self._tokenizer.encode(word.decode("utf-8"), add_special_tokens=False).ids).tobytes()
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids


def id_type(definition: str, end_id: int) -> str:
    """NumPy's name of the narrowest little-endian type for the tokenizer's ids and ``end_id``."""
    most = max(encoder(definition).largest_id, end_id)
    return "<u2" if most < 1 << 16 else "<u4"


def token_documents(docs: DataFrame, end_id: int, definition: str,
                    id_col: str = "doc_id", text_col: str = "text",
                    keys: Callable[[list[np.ndarray]], np.ndarray] | None = None) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs``: its text's ids and then ``end_id``.

    ``ids`` holds integers of :func:`id_type`.  A null text has no ids before
    ``end_id``.  ``keys``, if given, makes a column ``key``: one long for each
    document of a list.  It runs in the same Python worker, as a step of its
    own would keep a second one, with all its memory, beside each task.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())] + [("key", pa.int64())] * bool(keys))
    kind = id_type(definition, end_id)
    end = np.array([end_id], kind).tobytes()

    def run(batches):
        encode = encoder(definition).encode
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                ids = [found.astype(kind).tobytes() + end for found in encode(part.column(1).to_pylist())]
                key = [pa.array(keys([np.frombuffer(found, kind) for found in ids]), pa.int64())] if keys else []
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), *key], schema=schema)

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, ids binary" + (", key long" if keys else "")))
