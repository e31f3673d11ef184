import itertools
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from sanitas.llm.packing import pack, plan_sequences
from sanitas.llm.tokens import token_folder, token_pieces

ODD_TEXTS = [
    None, "", " ", "  ", "a", "a  b", "a \n b", "\n\nx \n", "it's 12 o'clock!  ", " lead", "trail ", "é ü  ß\x85 x",
    "<|endoftext|> is text", "\x1c a \x1d", "word " * 3000, "tab\t\t x", "漢字 かな  カナ",
]


def test_ids_equal_those_of_the_tokenizer(spark):
    whole = Tokenizer.from_file(os.path.join(token_folder(), "byte_bpe_50k.json"))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, piece string")
    got = {}
    for r in sorted(token_pieces(docs, 1000, token_folder()).collect(), key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.tokens, dtype="<u4").tolist()
        assert r.start == len(got.setdefault(r.doc_id, [])) and r.length == len(ids) <= 1000
        assert r.piece == 0 or r.length == 1000
        got[r.doc_id] += ids
    assert got == {i: [*whole.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(ODD_TEXTS)}


def fewest(lengths, capacity):
    """The optimum, by trying every assignment."""
    for n in itertools.count(1):
        def fits(at, room):
            if at == len(lengths):
                return True
            return any(
                fits(at + 1, [*room[:i], room[i] - lengths[at], *room[i + 1 :]])
                for i in range(n)
                if room[i] >= lengths[at] and room[i] not in room[:i]
            )

        if fits(0, [capacity] * n):
            return n


def test_plan_uses_the_fewest_sequences():
    draw = random.Random(5)
    for _ in range(60):
        lengths = [draw.randint(1, 20) for _ in range(9)]
        runs = plan_sequences({n: lengths.count(n) for n in lengths}, 20)
        used = max(first + repeats for _, _, repeats, first, _ in runs)
        assert used == fewest(sorted(lengths, reverse=True), 20), lengths


def test_every_piece_gets_its_own_place(spark):
    draw = random.Random(1)
    rows = [(None if i % 50 == 0 else i // 2, 7 if i % 3 else draw.randint(1, 64), "old") for i in range(3000)]
    out = pack(spark.createDataFrame(rows, "doc_id long, length long, offset string").repartition(5), 64).collect()
    assert len(out) == 3000
    sequences = {}
    for r in out:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.02 * sum(r[1] for r in rows) / 64


def test_empty_table_and_bad_lengths(spark):
    empty = spark.createDataFrame([], "doc_id long, length long")
    assert pack(empty, 64).count() == 0
    assert pack(spark.range(5000).selectExpr("id", "1L as length"), 2048).groupBy("sequence_id").count().count() == 3
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([(1, 65)], "doc_id long, length long"), 64)
