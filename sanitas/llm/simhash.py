"""SimHash near-duplicates over an inverted index of fingerprint bytes.

Two 64-bit fingerprints that differ in at most ``d`` bits share at least
``8 - d`` of their eight bytes in place.  Single bytes would give postings
that grow with the corpus, so an entry holds several bytes: the eight
positions form ``d + 2`` groups, of which at least two stay equal, and there
is one entry for every two groups.  Pairs that meet in a posting are kept if
they share the guaranteed number of bytes, and then compared bit by bit.

Postings of near copies can be very long.  Their fingerprints are linked
without forming pairs: each lists all values within half the distance, and two
fingerprints differ in at most ``d`` bits exactly when they share a value.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sanitas.operators.components import component_members
from sanitas.session import checkpoint_root

HASH_SEED = 42
# Fingerprints a posting may hold for its pairs to be formed.
PAIRED_POSTING = 64
_SHINGLES_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's shingles as a signed 64-bit number; zero without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    count = len(words) - shingle + 1
    ones = np.zeros(64, dtype="int64")
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    while part := list(itertools.islice(shingles, _SHINGLES_AT_ONCE)):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, part, itertools.repeat(HASH_SEED)), "<u8", len(part))
        ones += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="int64")
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """``(id_col, fingerprint)`` with the fingerprint as a signed number, one row per row of ``docs``.

    Words end at ASCII white space, and only A-Z are lower-cased.  A text with
    fewer words than a shingle counts as one shingle; a null text, or one
    without words, has fingerprint zero.
    """

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(text, shingle) for text in texts], dtype="int64")

    return docs.select(F.col(id_col), hashed(F.col(text_col)).alias("fingerprint"))


def _byte(value: Column, position: int) -> Column:
    return F.shiftrightunsigned(value, 8 * position).bitwiseAND(F.lit(255))


def fingerprint_links(values: DataFrame, max_bits: int) -> DataFrame:
    """``(src, dst)`` links that connect all fingerprints within ``max_bits`` of each other.

    ``values`` has one column ``fingerprint`` without repeats.  ``max_bits``
    is 0, 2 or 4.
    """
    if max_bits not in (0, 2, 4):
        raise ValueError("max_bits must be 0, 2 or 4")
    value = F.col("fingerprint")
    groups = np.array_split(range(8), max_bits + 2)
    entries = [
        F.struct(F.lit(i).alias("place"), value.bitwiseAND(F.lit(_mask([*a, *b]))).alias("bytes"))
        for i, (a, b) in enumerate(itertools.combinations(groups, 2))
    ]
    postings = values.select("fingerprint", F.explode(F.array(*entries)).alias("entry"))
    sizes = postings.groupBy("entry").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    sized = postings.join(sizes, "entry")

    paired = sized.where(F.col("size") <= PAIRED_POSTING)
    left, right = paired.select("entry", value.alias("src")), paired.select("entry", value.alias("dst"))
    shared = sum((_byte(F.col("src"), i) == _byte(F.col("dst"), i)).cast("int") for i in range(8))
    pairs = (
        left.join(right, "entry")
        .where(F.col("src") < F.col("dst"))
        .where(shared >= 8 - max_bits)
        .where(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits)
        .select("src", "dst")
    )

    flips = [_signed(sum(1 << b for b in bits)) for n in range(max_bits // 2 + 1) for bits in itertools.combinations(range(64), n)]
    crowded = sized.where(F.col("size") > PAIRED_POSTING).select("fingerprint").distinct()
    flip = F.explode(F.array(*map(F.lit, flips)))
    around = crowded.select("fingerprint", flip.alias("flip")).select("fingerprint", value.bitwiseXOR(F.col("flip")).alias("near"))
    centre = around.groupBy("near").agg(F.min("fingerprint").alias("dst"), F.count(F.lit(1)).alias("n")).where("n > 1")
    stars = around.join(centre, "near").where(value != F.col("dst")).select(value.alias("src"), "dst")
    return pairs.unionByName(stars).distinct()


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _mask(positions: list[int]) -> int:
    return _signed(sum(255 << (8 * int(p)) for p in positions))


def near_texts(
    docs: DataFrame, shingle: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id reachable over links.  The
    fingerprint is written as 16 lower-case hexadecimal digits.  Texts without
    words have fingerprint zero and link like any others.  Ids can be of any
    type with an order.  A row with a null id gets the component of its text,
    and repeated rows stay repeated.  Other columns are ignored, and an empty
    table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    rows = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    values = rows.groupBy("fingerprint").agg(F.min(id_col).alias("least"))
    joined = component_members(fingerprint_links(values.select("fingerprint"), max_bits))
    linked = values.join(joined.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    least = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    component = linked.join(least, "component").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return rows.join(component, "fingerprint").select(id_col, digits.alias("fingerprint"), "component_id")
