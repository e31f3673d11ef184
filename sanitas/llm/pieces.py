"""A fixed public vocabulary of word pieces, and words that share prefixes.

Words carry a mark for the space before them.  Distinct words are sorted and
walked depth first like a trie: each word keeps what was computed for the
prefix that it shares with the one before.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import sentencepiece

VOCABULARY = "piece_bpe_32k.model"
MARK = "▁"
# Key of a piece's id in its trie node.
END = ""


def vocabulary_model(tokenizer_dir: str) -> bytes:
    """The vocabulary's model file, to be sent to the tasks."""
    with open(os.path.join(tokenizer_dir, VOCABULARY), "rb") as file:
        return file.read()


def ordinary_pieces(model: bytes) -> dict[str, int]:
    """Ids of the pieces that stand for text, without control and byte pieces."""
    source = sentencepiece.SentencePieceProcessor(model_proto=model)
    return {
        source.id_to_piece(i): i
        for i in range(source.get_piece_size())
        if not (source.is_control(i) or source.is_unknown(i) or source.is_byte(i) or source.is_unused(i))
    }


@lru_cache(maxsize=2)
def backward_trie(model: bytes) -> dict:
    """Pieces by their characters from last to first; ``END`` holds a piece's id."""
    root: dict = {}
    for piece, piece_id in ordinary_pieces(model).items():
        node = root
        for char in reversed(piece):
            node = node.setdefault(char, {})
        node[END] = piece_id
    return root


def walk_prefixes(words: Iterable[str], first, step: Callable[[str, int, list], object]) -> Iterator[tuple[str, list]]:
    """``(word, values)`` in sorted order, with one value for each prefix of the word.

    ``step(word, end, values)`` makes the value of ``word[:end]`` from those of
    the shorter prefixes; ``first`` is the empty prefix's.  Prefixes shared
    with the word before are not computed again.  The list is reused.
    """
    values, before = [first], ""
    for word in sorted(words):
        shared, most = 0, min(len(word), len(before))
        while shared < most and word[shared] == before[shared]:
            shared += 1
        del values[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            values.append(step(word, end, values))
        before = word
        yield word, values
