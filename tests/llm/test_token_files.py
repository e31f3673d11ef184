"""Packed token files: round trips, random access and equality with the tokenizer."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sanitas.llm import jobs, token_files
from sanitas.llm.token_files import (
    END_ID, TokenFile, TokenFileWriter, TokenStore, WordEncoder, id_bits, pack_ids, read_token_files, unpack_ids,
    write_token_files,
)

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [
    "Hello, World! It's 2024.", "", None, "tabs\tand\nlines\r\nand  spaces ", "caf\u00e9 cafe\u0301 \u0130stanbul \u03a3\u0391\u03a3",
    "a<|endoftext|>b <|startoftext|>", "\u00a0\u2003wide\u3000gaps\x1c\x85", "\u4f60\u597d \U0001f600\U0001f600 x\u0301 \u0301", "word " * 60_000,
]


def whole_ids(text):
    """Ids of a text as the tokenizer gives them for all of it at once."""
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, token_files.VOCABULARY))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]


@pytest.mark.parametrize("size", [1, 2, 3, 1000, 49_408, 65_536, 65_537, 1 << 32])
def test_ids_round_trip_in_fewest_bits(size):
    width = id_bits(size)
    assert 2**width >= size and (width == 1 or 2 ** (width - 1) < size)
    ids = np.random.default_rng(1).integers(0, size, 1003).astype("<u4")
    ids[:2] = 0, size - 1
    packed = pack_ids(ids, width)
    assert len(packed) == -(-1003 * width // 8)
    assert (unpack_ids(packed, width, len(ids)) == ids).all()


def test_any_range_of_a_file(scratch):
    ids = np.random.default_rng(2).integers(0, 7, 70_000).astype("<u4")
    writer = TokenFileWriter(f"{scratch}/new/a.tok", 3)
    for part in np.split(ids, [0, 1, 10_000, 10_000, 65_000]):
        writer.add(str(len(part)), part)
    assert os.listdir(f"{scratch}/new") != ["a.tok"]
    writer.close()
    assert os.listdir(f"{scratch}/new") == ["a.tok"]
    with TokenFile(f"{scratch}/new/a.tok") as file:
        assert file.documents()["end"].to_pylist() == [0, 1, 10_000, 10_000, 65_000, 70_000]
        for start, stop in [(0, 70_000), (0, 1), (4_095, 4_097), (8_192, 8_192), (65_536, 80_000), (69_999, 70_000)]:
            assert (file.ids(start, stop) == ids[start:stop]).all()


def test_words_encoded_alone_equal_whole_texts():
    with open(os.path.join(FOLDER, token_files.VOCABULARY), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    for text in TEXTS:
        assert encoder.encode(text or "").tolist() == whole_ids(text)[:-1], text
    encoder.known.most_bytes = 5_000
    for i in range(300):
        assert encoder.encode(f"some new word{i}").tolist() == whole_ids(f"some new word{i}")[:-1]
        assert encoder.known.held_bytes < 7_000


def test_any_mix_of_characters_equals_whole_texts():
    with open(os.path.join(FOLDER, token_files.VOCABULARY), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, token_files.VOCABULARY))
    plain = [chr(c) for c in range(0x2100) if not token_files._OTHER.match(chr(c))]
    other = [*"\0\x1c\x85\xa0\u0301\u0308\u0130\u017f\u03a3\u2003\u4f60\u00bd\u00aa\u00ad|", "<|endoftext|>"]
    pick = random.Random(4)
    for letters in (plain, "'stremvld ST!3"):
        for share in (0, 0.1):
            for _ in range(2_000):
                text = "".join(pick.choice(other if pick.random() < share else letters) for _ in range(20))
                assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_a_run_of_letters_is_encoded_once_whatever_stands_around_it():
    with open(os.path.join(FOLDER, token_files.VOCABULARY), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    encoder.encode("Quillberry, quillberry. (QUILLBERRY) quillberry's \u201cquillberry\u201d")
    assert [word for word in encoder.known.found if "quill" in word.lower()] == ["quillberry"]


def test_store(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_IDS", 20_000)
    rows = [*enumerate(TEXTS), (3, "another third text"), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string").selectExpr("*", "1 AS start", "2 AS task", "'d' AS digest")
    write_token_files(docs, f"{scratch}/store", FOLDER)
    read = read_token_files(spark, f"{scratch}/store").orderBy("start").collect()
    assert [r.doc_id for r in read] == [None, None, 0, 1, 2, 3, 3, *range(4, 9)]
    got = sorted((str(r.doc_id), np.frombuffer(r.tokens, "<u4").tolist()) for r in read)
    assert got == sorted((str(i), whole_ids(text)) for i, text in rows)
    starts = np.cumsum([0, *(len(r.tokens) // 4 for r in read)])
    assert [r.start for r in read] == starts[:-1].tolist()
    store = TokenStore(spark, f"{scratch}/store")
    everything = np.concatenate([np.frombuffer(r.tokens, "<u4") for r in read])
    assert store.n_ids == len(everything)
    for start, stop in [(0, store.n_ids), (3, 40), (store.n_ids - 5, store.n_ids + 5), (7, 7)]:
        assert (store.ids(start, stop) == everything[start:stop]).all()


def test_empty_store(spark, scratch):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/store", FOLDER)
    assert read_token_files(spark, f"{scratch}/store").count() == 0
    assert TokenStore(spark, f"{scratch}/store").ids(0, 5).tolist() == []


def test_stored_documents(spark, scratch):
    rows = [(i, text) for i, text in enumerate(TEXTS[:5])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    start = 0
    for row in jobs.stored_tokens(spark, scratch).orderBy("doc_id").collect():
        ids = whole_ids(rows[row.doc_id][1])
        assert tuple(row[1:]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
