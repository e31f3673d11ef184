"""Jobs over stored tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.llm import (
    filter_audit, language, nearest, packing, piece_codec, secrets, simhash, token_files, tokens, toxicity, url_rules,
    vector_dedup,
)
from sanitas.llm.secrets import SecretRule
from sanitas.session import run_folder
from sanitas.sources.tables import read_table

# Tokens of one training sequence.
SEQUENCE_LENGTH = 2048
# Documents with fingerprints this close over shingles of this many words are near-duplicates.
SHINGLE_WORDS, MAX_BITS = 3, 2
# Embeddings at least this similar are near-duplicates.
MIN_COSINE = 0.93
# Neighbours are searched for each id divisible by the step.
QUERY_STEP, NEIGHBOURS = 20, 20
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
# Texts that score at least this much count as toxic.
TOXIC_SCORE = 0.3
# Rows of one fold are kept out of learning, to measure on: (folds, the one kept out).
TOXICITY_FOLDS, LANGUAGE_FOLDS = (4, 2), (5, 0)
# Filters of documents: few words, repetition, capitals, symbols and copies of earlier texts.
DOCUMENT_FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT = 50, 65, 5
# A private key reaches from its first line to its last.  If that is missing, it
# reaches over the header fields and base64 lines that follow; line breaks may be
# escaped or spaces.  All repeats are possessive, so long keys need no stack.
_KEY_NAME = "[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
_KEY_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[ \t>]*+"
_KEY_FIELD = rf"{_KEY_BREAK}(?:Proc-Type|DEK-Info|Version|Comment|Charset|Hash|MessageID):[^\r\n\\]{{0,200}}+"
_KEY_LINE = rf"{_KEY_BREAK}[A-Za-z0-9+/=]++(?![^\r\n\\\"'])"
_KEY_REST = " ++(?=[A-Za-z]*+[0-9+/=])[A-Za-z0-9+/=]{1,23}+(?![A-Za-z0-9+/=])"
_KEY_RUN = rf"""(?:\\[nr]|[ \t\r\n>"'+,])*+[A-Za-z0-9+/=]{{24,}}+(?:{_KEY_REST})?+"""
PRIVATE_KEY = (
    f"-----BEGIN {_KEY_NAME}(?:"
    f"(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END {_KEY_NAME}"
    f"|(?:{_KEY_FIELD})*+(?:{_KEY_LINE}|{_KEY_RUN})*+)"
)
# Kinds of secrets; the first ones are the base that is counted.
BASE_RULES = 3
SECRET_RULES = [
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", "[0-9a-f]{32,}", min_length=32),
    SecretRule("private_key", PRIVATE_KEY),
    SecretRule("access_token", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
]


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    pieces = tokens.token_pieces(read_table(spark, sf_dir, "documents"), SEQUENCE_LENGTH, tokens.token_folder())
    digests = pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    return packing.pack(digests, SEQUENCE_LENGTH)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a digest of their spans, and all spans."""
    found = secrets.scan_documents(read_table(spark, sf_dir, "documents"), SECRET_RULES)
    base = F.filter("found", lambda s: s["order"] < BASE_RULES)

    def count(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed("found").alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_texts(read_table(spark, sf_dir, "documents"), SHINGLE_WORDS, MAX_BITS)


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding among those with its label."""
    return vector_dedup.near_vectors(read_table(spark, sf_dir, "embeddings"), MIN_COSINE)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest embeddings of every twentieth one."""
    return nearest.nearest(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0, NEIGHBOURS)


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the URL rules allow or block every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, sf_dir, "pages"), rules, "allow")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    docs, folder = read_table(spark, sf_dir, "documents"), tokens.token_folder()
    return piece_codec.encode_texts(docs, folder, check=True)


def judge_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``held_out``, ``score`` and ``predicted``, learned from the labels of rows not held out."""
    folds, kept_out = TOXICITY_FOLDS
    held_out = F.coalesce(language.fold("doc_id", folds) == kept_out, F.lit(False))
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.withColumn("held_out", held_out).withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How toxic every document is."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    judged = judge_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return judged.select("doc_id", "held_out", "score", "predicted")


def judge_language(docs: DataFrame) -> DataFrame:
    """``docs`` with ``held_out``, ``lang_pred`` and ``score``, learned from the languages of rows not held out."""
    folds, kept_out = LANGUAGE_FOLDS
    held_out = F.coalesce(language.fold("doc_id", folds) == kept_out, F.lit(False))
    folder = tokens.token_folder()
    weights = language.fit_languages(docs.where(~held_out), folder)
    return language.identify(docs, weights, folder).withColumn("held_out", held_out)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, told from its text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    return judge_language(docs).select("doc_id", "held_out", "lang_pred", "score")


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where the ids of every document lie in a new store of packed token files, read back from it."""
    docs, path = read_table(spark, sf_dir, "documents"), run_folder(spark, "token-files")
    token_files.write_token_files(docs, path, tokens.token_folder())
    read = token_files.read_token_files(spark, path, docs.schema["doc_id"].dataType.simpleString())
    n_tokens = (F.octet_length("tokens") / 4).cast("long").alias("n_tokens")
    return read.select("doc_id", "start", n_tokens, F.crc32("tokens").alias("ids_crc32"))


def judge_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``digest`` of their texts, ``fails`` of the filters on single texts, ``good`` and ``toxic``.

    Bits of ``fails`` from the lowest: too few words, too many repeated ones,
    too many capitals, and symbols that prose seldom has.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(F.translate(text, "\t\n\x0b\x0c\r", "     "), " "), lambda w: w != "")
    n_words, n_distinct = F.size("words"), F.size(F.array_distinct("words"))
    failing = [
        n_words < MIN_WORDS,
        100 * n_distinct < MIN_DISTINCT_PERCENT * n_words,
        100 * F.regexp_count("text", F.lit("[A-Z]")) > MAX_CAPITAL_PERCENT * F.length("text"),
        F.col("text").rlike("[#$%&*|]"),
    ]
    fails = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failing)), F.lit(0))
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"), words.alias("words"))
    judged = judged.select("doc_id", "part", F.md5("text").alias("digest"), fails.alias("fails"))
    known = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    return judged.join(known, "doc_id", "left").fillna(0, ["good", "toxic"])


def filter_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five document filters keep and remove in every order, for each source."""
    judged = judge_filters(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    counted = filter_audit.count_texts(judged, len(DOCUMENT_FILTERS) - 1, ["good", "toxic"])
    return filter_audit.audit_filters(counted, DOCUMENT_FILTERS, {"good": "good_lost", "toxic": "toxic_lost"})
