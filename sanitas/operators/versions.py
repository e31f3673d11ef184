"""Keeping the latest version of each keyed row across daily extracts.

The rule "greatest extract date wins; among distinct rows of that date the
greatest by the other columns in table order, nulls lowest" is the maximum of
one struct ``(extract_date, col1, col2, ...)`` per key.  That maximum is
associative, commutative and idempotent, so merging extracts one at a time,
all at once, or re-applying one gives the same table, and the aggregate is
computed partially on the map side before the shuffle (a hot key collapses
to one row per task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str, version_col: str = "extract_date") -> DataFrame:
    """One row per ``key``: its newest version, columns in the input order."""
    others = [c for c in df.columns if c not in (key, version_col)]
    packed = F.struct(F.col(version_col).alias(version_col), *[F.col(c).alias(c) for c in others])
    reduced = df.groupBy(key).agg(F.max(packed).alias("_v"))
    return reduced.select(*[F.col(key) if c == key else F.col(f"_v.{c}").alias(c) for c in df.columns])
