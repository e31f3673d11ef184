"""Byte-level BPE token ids for whole texts.

A token of this vocabulary never runs over a space that is followed by other
text, so a text can be cut before such spaces and every part encoded on its
own.  Parts repeat a lot, and each task remembers the ids of those it has met.
"""

from __future__ import annotations

import array
import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.llm.memory import WordMemory

VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Closes every document.
END_ID = 0

# The text that stands for the end of a text, which is always one token.
END_TEXT, END_TEXT_ID = "<|endoftext|>", 50_256
# Memory for the ids of remembered parts, and documents that a task returns at once.
REMEMBERED_BYTES = 48 << 20
_DOCS_AT_ONCE = 256

_PIECE = pa.schema([("id", pa.string()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("tokens", pa.binary())])
_JOINED_SPACE = re.compile(r" (?:\s|\Z)")
_CUT = re.compile(r" (?=\S)")


def token_folder() -> str:
    """The folder of public vocabularies, named by ``TOKENIZER_DIR``."""
    return os.environ["TOKENIZER_DIR"]


class TokenEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self._bpe = tiktoken.Encoding(
            "byte_bpe",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
            special_tokens={},
        )
        self.known = WordMemory(REMEMBERED_BYTES)

    def _bytes(self, part: str) -> bytes:
        return array.array("I", self._bpe.encode_ordinary(part)).tobytes()

    def encode(self, text: str) -> bytes:
        if END_TEXT in text:
            return array.array("I", [END_TEXT_ID]).tobytes().join(map(self.encode, text.split(END_TEXT)))
        self.known.make_room()
        first, *rest = _CUT.split(text) if _JOINED_SPACE.search(text) else text.split(" ")
        for part in self.known.unknown(rest):
            self.known.learn(part, self._bytes(" " + part))
        return self._bytes(first) + b"".join(map(self.known.found.__getitem__, rest))


def token_pieces(
    docs: DataFrame, capacity: int, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, piece, start, length, tokens)``: every document's ids, cut where longer than ``capacity``.

    ``tokens`` holds little-endian unsigned 32-bit ids, the last of a document
    being ``END_ID``.  A null text counts as empty.  Only documents longer
    than ``capacity`` are cut; their first piece takes what does not fill a
    whole one.  Repeated rows and null ids are encoded like any others.
    """
    with open(os.path.join(tokenizer_dir, VOCABULARY), "rb") as file:
        ranks = file.read()
    end = array.array("I", [END_ID]).tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(ranks)
        for batch in batches:
            for at in range(0, len(batch), _DOCS_AT_ONCE):
                rows = []
                part = batch.slice(at, _DOCS_AT_ONCE)
                for doc_id, text in zip(part["id"].to_pylist(), part["text"].to_pylist()):
                    ids = encoder.encode(text) + end
                    total = len(ids) // 4
                    cuts = [0, *range(total % capacity or capacity, total, capacity), total]
                    for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                        rows.append((doc_id, piece, start, stop - start, ids[4 * start : 4 * stop]))
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), _PIECE.types)], schema=_PIECE)

    id_type = docs.schema[id_col].dataType.simpleString()
    known = docs.select(F.col(id_col).cast("string").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    out = known.mapInArrow(pieces, "id string, piece int, start long, length long, tokens binary")
    return out.withColumn("id", F.col("id").cast(id_type)).withColumnRenamed("id", id_col)
