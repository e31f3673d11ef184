import os
import random

import sentencepiece

from sanitas.llm.piece_codec import PieceCodec, decode_ids, encode_texts
from sanitas.llm.pieces import VOCABULARY, vocabulary_model
from sanitas.llm.tokens import token_folder

ODD = [None, "", " ", "   ", "a", " a  b ", "x▁y", "▁", "line\nbreak\t", "<0x0A> <s>", "漢字😀 é", "�", "a" * 5000, "zq" * 3000,
       "trail ", "ｆｕｌｌ", "hello " * 2000]


def test_ids_equal_the_vocabulary_encoder(spark):
    draw = random.Random(3)
    texts = ODD + ["".join(draw.choices("aeinorst  lhdu.,ßéñ\n", k=400)) for _ in range(200)]
    whole = sentencepiece.SentencePieceProcessor(model_file=os.path.join(token_folder(), VOCABULARY))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "twice", "x")] * 2, "doc_id long, text string, ids string")
    encoded = encode_texts(docs, token_folder())
    rows = encoded.collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        text = "twice" if r.doc_id is None else texts[r.doc_id]
        assert r.ids == (None if text is None else whole.encode(text)), text
    for r in decode_ids(encoded, token_folder()).where("doc_id is not null").collect():
        text = texts[r.doc_id]
        assert r.text == (text and text.replace("▁", " "))


def test_real_texts(spark, sf_small):
    texts = [r.text for r in spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("text").collect()]
    whole = sentencepiece.SentencePieceProcessor(model_file=os.path.join(token_folder(), VOCABULARY))
    assert [i.tolist() for i in PieceCodec(vocabulary_model(token_folder())).encode(texts)] == whole.encode(texts, num_threads=1)


def test_empty_table(spark):
    empty = encode_texts(spark.createDataFrame([], "doc_id long, text string"), token_folder())
    assert empty.count() == 0 == decode_ids(empty, token_folder()).count()
