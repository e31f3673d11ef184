"""From raw documents to packed training sequences, in stages.

Every stage works on all that the one before it kept.  Its result is written
as Parquet to the shared folder and read again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.llm import jobs, packing, secrets, simhash, tokens
from sanitas.llm.language import UNDETERMINED
from sanitas.session import run_folder
from sanitas.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in a language; those without letters go."""
    rows = docs.select("doc_id", "text", "lang", F.struct("*").alias("row"))
    return jobs.judge_language(rows).where(F.col("lang_pred") != UNDETERMINED).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return jobs.judge_toxicity(rows, read_table(spark, sf_dir, "labels")).where("predicted = 0").select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Rows are told apart by all their columns, so repeated and null ids do no harm.
    """
    key = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64(*docs.columns)).alias("key")
    groups = simhash.near_texts(docs.select(key, "text"), jobs.SHINGLE_WORDS, jobs.MAX_BITS, id_col="key")
    kept = groups.where(F.col("key") == F.col("component_id")).select("key")
    rows = docs.select(key, F.struct("*").alias("row")).join(kept, "key", "left_semi")
    return rows.dropDuplicates(["key"]).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    return secrets.redact(docs, jobs.SECRET_RULES).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every piece of every document and its place in a training sequence."""
    pieces = tokens.token_pieces(docs, jobs.SEQUENCE_LENGTH, tokens.token_folder())
    return packing.pack(pieces, jobs.SEQUENCE_LENGTH)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage in turn to the documents in ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
