"""Find and repair what one stored copy of a table lacks, without comparing every row.

A :class:`DigestedTable` keeps digests beside its rows: one for each *block*,
the rows that share a date and a bucket of key hashes.  Two copies are compared
block by block first.  Rows are read and joined only from months that hold a
differing block, and only those of differing blocks are shuffled, so finding a
day of missed deliveries costs about as much as the rows of the dates it
touched, whatever the size of the table.

A repair replaces the months that it changes.  Until that is done their
digests say *unsure*, so a repair that stopped halfway is found and finished by
the next one.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.session import run_folder
from sanitas.sources.parquet import overwrite_dynamic_partitions, overwrite_partitioned
from sanitas.specs import TableSpec

# Key-hash buckets for each date. More make blocks smaller and digests more.
BUCKETS = 64

_DIGESTS = "date date, bucket int, n bigint, digest decimal(38,0), month string"
# Stands for all months while a whole table is being written.
_ALL = "all"


class DigestedTable:
    """A stored table with one row per key, its rows partitioned by month and digested by block."""

    def __init__(self, spark: SparkSession, table_dir: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.key = spec.primary_key[0]
        self.date = spec.partition_column
        self.data_dir = f"{table_dir.rstrip('/')}/data"
        self.digest_dir = f"{table_dir.rstrip('/')}/digests"

    def write(self, rows: DataFrame) -> None:
        """Store ``rows`` as the whole table."""
        self._mark_unsure([_ALL], whole=True)
        overwrite_partitioned(self._stored(rows), self.data_dir, "month", [self.date, self.key])
        self._write_digests(self._digested(self._read()), "static")

    def table(self) -> DataFrame:
        return self._read().select(*self.spec.column_names)

    def digests(self) -> DataFrame:
        """One row per block; a month whose rows may not fit its digests has one row without a bucket."""
        return self.spark.read.schema(_DIGESTS).parquet(self.digest_dir)

    def unsure_months(self) -> list[str]:
        months = [r.month for r in self.digests().where(F.col("bucket").isNull()).select("month").collect()]
        if _ALL in months:
            raise RuntimeError(f"{self.data_dir} was not written completely; write the table again")
        return months

    def blocks(self, months: list[str]) -> DataFrame:
        """The rows of ``months`` with their ``month``, ``date`` and ``bucket``; other months are not read."""
        return self._read().where(F.col("month").isin(*months)).select(
            *self.spec.column_names, "month", F.col(self.date).alias("date"), self._bucket().alias("bucket")
        )

    def replace_rows(self, changes: DataFrame, months: list[str]) -> None:
        """Put the rows of ``changes`` in place of those with the same key, all within ``months``.

        ``changes`` has a key column and ``row``, the new row, or null to remove it.
        """
        self._mark_unsure(months)
        kept = self._read().where(F.col("month").isin(*months)).join(changes.select(self.key), self.key, "left_anti")
        new = changes.where(F.col("row").isNotNull()).select("row.*")
        rows = self._stored(kept.select(*self.spec.column_names).unionByName(new))
        # Only partitions that get rows are replaced, so a month left empty needs one that is not live.
        marks = self.spark.createDataFrame([(m, False) for m in months], "month string, live boolean")
        overwrite_dynamic_partitions(
            rows.unionByName(marks, allowMissingColumns=True), self.data_dir, "month", [self.date, self.key]
        )
        self.refresh_digests(months)

    def refresh_digests(self, months: list[str]) -> None:
        """Digest the stored rows of ``months`` again."""
        self._mark_unsure(months)
        found = self._digested(self._read().where(F.col("month").isin(*months)))
        # An emptied month keeps a digest of no rows, which replaces its mark.
        none = self.spark.createDataFrame([(None, 0, 0, Decimal(0), m) for m in months], _DIGESTS)
        digests = found.unionByName(none).groupBy("month", "date", "bucket").agg(
            F.sum("n").alias("n"), F.sum("digest").cast("decimal(38,0)").alias("digest")
        )
        self._write_digests(digests)

    def _stored(self, rows: DataFrame) -> DataFrame:
        month = F.coalesce(F.date_format(self.date, "yyyy-MM"), F.lit("none"))
        return rows.select(*self.spec.column_names, F.lit(True).alias("live"), month.alias("month"))

    def _read(self) -> DataFrame:
        schema = f"{self.spec.ddl}, live boolean, month string"
        return self.spark.read.schema(schema).parquet(self.data_dir).where("live").drop("live")

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(BUCKETS)).cast("int")

    def _digested(self, rows: DataFrame) -> DataFrame:
        # A hash passes over nulls, so which columns are null is hashed too.
        nulls = [F.col(c).isNull() for c in self.spec.column_names]
        row_hash = F.xxhash64(*self.spec.column_names, *nulls).cast("decimal(38,0)")
        return rows.groupBy(F.col(self.date).alias("date"), self._bucket().alias("bucket"), "month").agg(
            F.count(F.lit(1)).alias("n"), F.sum(row_hash).cast("decimal(38,0)").alias("digest")
        )

    def _mark_unsure(self, months: list[str], whole: bool = False) -> None:
        marks = self.spark.createDataFrame([(None, None, None, None, m) for m in months], _DIGESTS)
        self._write_digests(marks.coalesce(1), "static" if whole else "dynamic")

    def _write_digests(self, digests: DataFrame, mode: str = "dynamic") -> None:
        writer = digests.write.mode("overwrite").option("partitionOverwriteMode", mode)
        writer.partitionBy("month").parquet(self.digest_dir)


@dataclass(frozen=True)
class Comparison:
    """What :func:`compare` found.

    ``rows`` has one row per differing key: ``difference`` (``missing`` or
    ``extra`` in the copy, or ``changed``), ``changed_columns``, the original's
    ``row``, and the months it lies in on both sides.  ``months`` lists
    the months whose rows were read.
    """

    rows: DataFrame
    months: list[str]


def compare(original: DigestedTable, copy: DigestedTable) -> Comparison:
    """Compare two stored tables of the same kind; rows are read only where their digests differ.

    Nulls are equal to each other and text is compared exactly.
    """
    spark, spec, key = original.spark, original.spec, original.key
    folder = run_folder(spark, "comparison")
    unsure = sorted({*original.unsure_months(), *copy.unsure_months()})

    a, b = original.digests().where("n > 0").alias("a"), copy.digests().where("n > 0").alias("b")
    same_block = (F.col("a.month") == F.col("b.month")) & (F.col("a.bucket") == F.col("b.bucket")) & F.col(
        "a.date").eqNullSafe(F.col("b.date"))
    equal = F.col("a.n").eqNullSafe(F.col("b.n")) & F.col("a.digest").eqNullSafe(F.col("b.digest"))
    differing = a.join(b, same_block, "full").where(~equal).select(
        *[F.coalesce(f"a.{c}", f"b.{c}").alias(c) for c in ("month", "date", "bucket")]
    )
    # Stored first, so that Spark knows how small the list is when it joins it to the rows.
    differing.write.parquet(f"{folder}/blocks")
    blocks = spark.read.schema("month string, date date, bucket int").parquet(f"{folder}/blocks")
    months = sorted({*unsure, *[r.month for r in blocks.select("month").distinct().collect()]})

    def side(table: DigestedTable) -> DataFrame:
        rows = table.blocks(months).alias("r")
        listed = (F.col("r.month") == F.col("d.month")) & (F.col("r.bucket") == F.col("d.bucket")) & F.col(
            "r.date").eqNullSafe(F.col("d.date"))
        found = rows.where(~F.col("month").isin(*unsure)).join(blocks.alias("d"), listed, "left_semi")
        found = found.unionByName(rows.where(F.col("month").isin(*unsure)))
        return found.select(key, "month", F.struct(*spec.column_names).alias("row"))

    o, c = side(original).alias("o"), side(copy).alias("c")
    changed = [F.when(~F.col(f"o.row.{n}").eqNullSafe(F.col(f"c.row.{n}")), F.lit(n)) for n in spec.column_names]
    both = F.col("o.row").isNotNull() & F.col("c.row").isNotNull()
    kind = F.when(F.col("c.row").isNull(), "missing").when(F.col("o.row").isNull(), "extra").otherwise("changed")
    rows = o.join(c, F.col(f"o.{key}") == F.col(f"c.{key}"), "full").select(
        F.coalesce(f"o.{key}", f"c.{key}").alias(key), kind.alias("difference"),
        F.when(both, F.concat_ws(",", *changed)).alias("changed_columns"),
        F.col("o.row").alias("row"), F.col("o.month").alias("month"), F.col("c.month").alias("copy_month"),
    ).where("difference != 'changed' or changed_columns != ''")
    rows.write.parquet(f"{folder}/rows")
    return Comparison(spark.read.schema(rows.schema).parquet(f"{folder}/rows"), months)


def repair(copy: DigestedTable, found: Comparison) -> None:
    """Make ``copy`` equal to the original it was compared with."""
    ends = F.explode(F.array_compact(F.array("month", "copy_month")))
    changed = sorted(r[0] for r in found.rows.select(ends).distinct().collect())
    if changed:
        copy.replace_rows(found.rows.select(copy.key, "row"), changed)
    unchanged = sorted(set(found.months) - set(changed))
    if unchanged:
        copy.refresh_digests(unchanged)
