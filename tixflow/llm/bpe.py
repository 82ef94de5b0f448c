"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

The BPE encoding of a byte string has one last token, and without it the rest is again the encoding of
a shorter prefix. ``last[i]`` stores that token for the prefix of ``i`` bytes. A token can follow a prefix
exactly when it and the prefix's last token stay as they are if their bytes are merged together. So text
can be appended without touching earlier entries, and an edit re-encodes from its own position only.

Null and empty texts have no tokens. Repeated rows are encoded like any other.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tixflow.sources.tables import read_table

#: How texts are cut before merging: contractions, words, numbers, other marks and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Remembered pieces and token pairs per Python worker; a full memory is emptied, results do not depend on it.
MEMORY = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a vocabulary file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _Pieces(dict):
    """Tokens of pieces by text; a missing piece is encoded, and remembered unless it is long."""

    def __init__(self, encode: Callable[[str], tuple[int, ...]]):
        self.encode = encode

    def __missing__(self, piece: str) -> tuple[int, ...]:
        found = self.encode(piece)
        if len(piece) <= 64:
            if len(self) >= MEMORY:
                self.clear()
            self[piece] = found
        return found


class PrefixEncoder:
    """Encodes pieces of text with the tokens of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._pairs: dict[tuple[int, int], bool] = {}
        self._pieces = _Pieces(self.encode_piece)

    def _merge(self, data: bytes) -> list[bytes]:
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
            if rank == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two tokens gives the same two tokens."""
        known = self._pairs.get((left, right))
        if known is None:
            if len(self._pairs) >= MEMORY:
                self._pairs.clear()
            a, b = self.tokens[left], self.tokens[right]
            known = self._pairs[left, right] = self._merge(a + b) == [a, b]
        return known

    def extend(self, piece: bytes, last: list[int]) -> list[int]:
        """Complete ``last`` for ``piece``; entries that exist already stay valid when bytes are appended."""
        last = last or [-1]
        for end in range(len(last), len(piece) + 1):
            for begin in range(max(0, end - self.longest), end):
                token = self.ranks.get(piece[begin:end])
                if token is not None and (begin == 0 or self.fits(last[begin], token)):
                    last.append(token)
                    break
        return last

    def edit(self, old: bytes, last: list[int], new: bytes) -> list[int]:
        """Prefix tokens of ``new``, reusing those of ``old`` up to the first changed byte."""
        same = next((i for i, (a, b) in enumerate(zip(old, new)) if a != b), min(len(old), len(new)))
        return self.extend(new, last[:same + 1])

    def walk_back(self, last: list[int]) -> list[int]:
        """The token sequence that the prefix tokens describe."""
        out, at = [], len(last) - 1
        while at > 0:
            out.append(last[at])
            at -= len(self.tokens[last[at]])
        return out[::-1]

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        whole = self.ranks.get(data)
        return (whole,) if whole is not None else tuple(self.walk_back(self.extend(data, [])))

    def encode(self, text: str, split: regex.Pattern) -> list[int]:
        return list(chain.from_iterable(map(self._pieces.__getitem__, split.findall(text))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", key: str = "doc_id",
                 digest: bool = False) -> DataFrame:
    """Token ids of every text, or with ``digest`` their count and the hashes of ids and decoded bytes.

    The encoder is broadcast: its size is fixed by the vocabulary and does not grow with the data. A Python worker
    keeps it, and the pieces it remembers, from one task to the next.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(PrefixEncoder(ranks))
    key_type = docs.schema[key].dataType.simpleString()
    result = "n_tokens bigint, ids_sha256 string, decoded_sha256 string" if digest else "ids array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, split = shared.value, regex.compile(SPLIT_PATTERN)
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                ids = (encoder.encode(value.as_py() or "", split) for value in part.column(1))
                if digest:
                    rows = [(len(i), hashlib.sha256(np.array(i, dtype="<u4").tobytes()).hexdigest(),
                             hashlib.sha256(encoder.decode(i)).hexdigest()) for i in ids]
                    counts, hashes, decoded = zip(*rows)
                    columns = [pa.array(counts, pa.int64()), pa.array(hashes, pa.string()), pa.array(decoded, pa.string())]
                    names = ["n_tokens", "ids_sha256", "decoded_sha256"]
                else:
                    columns, names = [pa.array(list(ids), pa.list_(pa.int32()))], ["ids"]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], [key, *names])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {key_type}, {result}")


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of every document; the vocabulary defaults to the folder in TOKENIZER_DIR."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_texts(read_table(spark, data_dir, "documents"), read_ranks(vocabulary), digest=True)
