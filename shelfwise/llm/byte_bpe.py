"""Byte-level BPE encoding and decoding through a sentencepiece model built from the vocabulary.

The rank file lists byte strings. Each byte is written as one printable
character, so every entry becomes a sentencepiece piece whose score is its
negative rank: merging the best-scored pair first is then the same as
merging the pair of lowest rank. The model normalises nothing and adds
nothing. Texts are cut by the split pattern, each part is encoded on its
own, and ids are turned back into bytes by the inverse mapping.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.words import slices

RANK_FILE = "byte_bpe_50k.tiktoken"
# \s of the published pattern, written as the Unicode property so that control characters such as U+001C don't count.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
CACHED_PARTS, CACHED_CHARS = 200_000, 64
UNKNOWN = "⁇"
BPE, NORMAL_PIECE, UNKNOWN_PIECE = 2, 1, 2


def byte_characters() -> list[str]:
    """One printable character for each byte: itself where it is printable Latin-1, else one from U+0100 on."""
    spare = iter(range(256, 512))
    return [chr(b) if 33 <= b <= 126 or (161 <= b <= 255 and b != 173) else chr(next(spare)) for b in range(256)]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _block(field: int, data: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(data)) + data


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def serialise(pieces: list[str]) -> bytes:
    """A sentencepiece BPE model of these pieces, best first, without normalisation; the unknown piece comes last."""
    entries = [_block(1, piece.encode()) + _varint(2 << 3 | 5) + struct.pack("<f", -rank) + _number(3, NORMAL_PIECE)
               for rank, piece in enumerate(pieces)]
    entries.append(_block(1, UNKNOWN.encode()) + _number(3, UNKNOWN_PIECE))
    trainer = _number(3, BPE)
    normaliser = _block(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(_block(1, e) for e in entries) + _block(2, trainer) + _block(3, normaliser)


def read_ranks(path: str) -> list[bytes]:
    """Byte strings of a rank file in the order of their ranks, which are the ids."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(entry) for entry, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks have gaps")
    return [ranks[k] for k in range(len(ranks))]


@dataclass
class Vocabulary:
    """What executors need to encode and decode."""

    entries: list[bytes]
    model: bytes

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        character = byte_characters()
        entries = read_ranks(path)
        return cls(entries, serialise(["".join(character[b] for b in entry) for entry in entries]))


class Codec(dict):
    """Encodes and decodes texts; as a dictionary it remembers the ids of short parts already met."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.entries = vocabulary.entries
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.model)
        self.characters = dict(enumerate(byte_characters()))

    def __missing__(self, part: str) -> list[int]:
        ids = self.pieces.encode(part.encode().decode("latin-1").translate(self.characters))
        if len(part) <= CACHED_CHARS:
            if len(self) >= CACHED_PARTS:
                self.clear()
            self[part] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.__getitem__, SPLIT.findall(text))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.entries.__getitem__, ids))


def tokenise(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` (the bytes that the ids stand for) of every text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in batches:
            for part in slices(batch):
                ids = [codec.encode(text or "") for text in part.column("text").to_pylist()]
                at = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
                flat = np.fromiter(chain.from_iterable(ids), dtype=np.int32, count=at[-1])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(at), pa.array(flat)),
                     pa.array([codec.decode(x) for x in ids], pa.binary())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, ids array<int>, decoded binary")


def token_digests(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document.

    ``rank_file`` defaults to the 50k byte-level vocabulary in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    tokens = tokenise(spark.read.parquet(f"{root}/documents.parquet"), Vocabulary.load(path))
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
