"""SentencePiece encoding and decoding of whole texts.

The vocabulary's own encoder merges pairs of pieces by rank.  Its result is
the only segmentation in which every two neighbours stay apart when they are
encoded alone.  A Viterbi pass that forbids all other neighbours therefore
finds it, with one best last piece for each prefix, and distinct words share
these prefixes.
"""

from __future__ import annotations

import array
from collections.abc import Iterator
from functools import lru_cache
from re import compile as pattern

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.llm.pieces import END, MARK, backward_trie, vocabulary_model, walk_prefixes

_MARKED = pattern(f"{MARK}+[^{MARK}]*")
_REMEMBERED = 600_000
_TEXT_AT_ONCE = 1 << 21


class PieceCodec:
    """Encodes and decodes texts; remembers the words and neighbours it has met."""

    def __init__(self, model: bytes):
        self._source = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._surface = [self._source.id_to_piece(i) for i in range(self._source.get_piece_size())]
        self._bytes = {i: bytes([int(s[3:5], 16)]) for i, s in enumerate(self._surface) if self._source.is_byte(i)}
        self._byte_ids = {b[0]: i for i, b in self._bytes.items()}
        self._decoded = [self._bytes.get(i, s.encode()) for i, s in enumerate(self._surface)]
        # For each piece the pieces on its left met so far, and whether the encoder leaves the two apart.
        self._apart: list[dict[int, bool]] = [{} for _ in self._surface]
        self._judged = 0
        self._known: dict[str, bytes] = {}
        self._children = self._branches(backward_trie(model))

    def _branches(self, node: dict) -> dict[str, tuple[dict, int, dict[int, bool] | None]]:
        """For each character that a trie node goes on with: what follows, and the piece there with its neighbours."""
        out = {}
        for char, child in node.items():
            if char != END:
                piece = child.get(END, -1)
                out[char] = self._branches(child), piece, None if piece < 0 else self._apart[piece]
        return out

    def _stay_apart(self, left: int, right: int) -> bool:
        if self._judged > 4 * _REMEMBERED:
            self._judged = 0
            for neighbours in self._apart:
                neighbours.clear()
        text = self._surface[right] if left < 0 else self._surface[left] + self._surface[right]
        # A line break merges with nothing; it and the mark before it come first.
        apart = self._source.encode("\n" + text)[2:] == [i for i in (left, right) if i >= 0]
        self._apart[right][left] = apart
        self._judged += 1
        return apart

    def _last_piece(self, word: str, end: int, last: list) -> tuple[int, int]:
        """Start and id of the last piece of ``word[:end]``; a character without a piece has id -1.

        At most one piece fits behind the best path of the text before it.
        """
        children, at = self._children, end - 1
        while at >= 0 and (branch := children.get(word[at])) is not None:
            children, piece, neighbours = branch
            if neighbours is not None:
                left = last[at][1]
                apart = neighbours.get(left)
                if apart or apart is None and self._stay_apart(left, piece):
                    return at, piece
            at -= 1
        return end - 1, -1

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of marked words, under the word without its first mark."""
        for word, last in walk_prefixes(words, (0, -1), self._last_piece):
            ids, end = [], len(word)
            while end:
                start, piece = last[end]
                if piece >= 0:
                    ids.append(piece)
                else:
                    ids.extend(self._byte_ids[b] for b in reversed(word[start].encode()))
                end = start
            ids.reverse()
            self._known[word[1:]] = array.array("i", ids).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = []
        for text in texts:
            if text and (text[0] == " " or "  " in text or MARK in text):
                split.append([word[1:] for word in _MARKED.findall(MARK + text.replace(" ", MARK))])
            else:
                split.append(text.split(" ") if text else [])
        if len(self._known) > _REMEMBERED:
            self._known.clear()
        new: set[str] = set()
        for words in split:
            new.update(set(words).difference(self._known))
        self._learn({MARK + word for word in new})
        return [np.frombuffer(b"".join(map(self._known.__getitem__, words)), dtype="int32") for words in split]

    def decode(self, ids) -> str:
        """The text that ``ids`` stand for; bytes that form no character become U+FFFD."""
        text = b"".join(map(self._decoded.__getitem__, ids)).decode(errors="replace")
        return text.replace(MARK, " ")[1:]


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_texts(
    docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text", check: bool = False
) -> DataFrame:
    """``(id_col, ids)`` for every row of ``docs``; with ``check`` also ``restored``.

    ``restored`` tells whether the ids decode to the text again; only a text
    that holds the mark for spaces itself does not.

    A null text has null ids, an empty one none.  Repeated rows and null ids
    are encoded like any others, and other columns are ignored.
    """
    model = vocabulary_model(tokenizer_dir)

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["text"].str.len().fillna(0).cumsum() // _TEXT_AT_ONCE
            for _, part in batch.groupby(sizes):
                codec = _codec(model)
                ids = [None if t is None else i for t, i in zip(part["text"], codec.encode([t or "" for t in part["text"]]))]
                out = pd.DataFrame({"id": part["id"].to_list(), "ids": ids})
                if check:
                    out["restored"] = [None if t is None else codec.decode(i.tolist()) == t for t, i in zip(part["text"], ids)]
                yield out

    return _mapped(docs, id_col, F.col(text_col).alias("text"), encoded, "ids array<int>" + ", restored boolean" * check)


def decode_ids(encoded: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``(id_col, text)`` for every row of ``encoded``; null ids give a null text."""
    model = vocabulary_model(tokenizer_dir)

    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [None if ids is None else _codec(model).decode(ids) for ids in batch["ids"]]
            yield pd.DataFrame({"id": batch["id"], "text": texts})

    return _mapped(encoded, id_col, F.col(ids_col).alias("ids"), decoded, "text string")


def _mapped(rows: DataFrame, id_col: str, column, function, result: str) -> DataFrame:
    id_type = rows.schema[id_col].dataType.simpleString()
    out = rows.select(F.col(id_col).cast("string").alias("id"), column).mapInPandas(function, f"id string, {result}")
    return out.select(F.col("id").cast(id_type).alias(id_col), *out.columns[1:])
