import os

import corpus_pipeline
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, gaps string, row string, key string"


def rows_of(spark, texts):
    """Invented rows, with columns named like those that stages use inside."""
    rows = [(i, t, "en", "s", None if t is None else len(t), "a", "b", "c", "d") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def labelled(spark, folder, pairs):
    spark.createDataFrame(pairs, "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))


def test_stages_keep_columns_and_handle_odd_rows(spark, scratch):
    clean = "the cat and the dog walk over number {} and find token=abcdefgh{} in the green garden of house {}"
    texts = [(i, clean.format(i * 7, i, i * i)) for i in range(40)]
    nouns = "tree sea lake road moon sun rain snow wind cloud".split()
    texts += [(40 + i, clean.format(i, i, i * 3) + f" scumbag {nouns[i % 10]} scumbag {nouns[i // 4]}") for i in range(40)]
    texts += [(200, None), (201, ""), (202, "12 34 !?"), (None, "a text without an id"), (203, "copy of one text here"),
              (204, "copy of one text here"), (203, "copy of one text here"), (205, "word " * 30_000)]
    docs = rows_of(spark, texts)
    labelled(spark, scratch, [(i, 1, int(i >= 40)) for i in range(80)] + [(None, 1, 1), (200, None, None)])
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == [f.strip().split()[0] for f in SCHEMA.split(",")]
        docs = docs.checkpoint()
        kept[name] = [r.doc_id for r in docs.collect()]
    assert not {200, 201, 202} & set(kept["language"]) and len(kept["language"]) == len(texts) - 3
    assert sum(i is not None and i < 40 for i in kept["toxicity"]) == 40
    assert not any(i is not None and 40 <= i < 80 for i in kept["toxicity"])
    assert None in kept["toxicity"] and {203, 204, 205} <= set(kept["toxicity"])
    assert kept["near_duplicates"].count(203) == 1 and 204 not in kept["near_duplicates"]
    assert sorted(map(str, kept["secrets"])) == sorted(map(str, kept["near_duplicates"]))
    assert docs.where(F.col("text").contains("token=")).count() == 0
    assert docs.where(F.col("n_chars") != F.length("text")).count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, scratch)
    assert packed.where("piece = 0").count() == len(kept["secrets"])


def test_empty_documents(spark, scratch):
    labelled(spark, scratch, [])
    docs = rows_of(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
    assert docs.count() == 0
