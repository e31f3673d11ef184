"""Stored register tables that change together.

Extracts are merged into the current tables, newest version of every key
winning, and all tables that a load changes are published at once.  Every
publication writes new files for just the date partitions it touches, also for
those that a corrected row leaves, and then appends one row that names them.
Until that row is there, readers see the tables as they were; a load that
stopped is simply run again.  No file is changed or deleted, so every earlier
version stays readable.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.plans.register import PERSON, SPECS, VACCINE, read_extracts
from sanitas.session import read_if_present, run_folder
from sanitas.sources.csv_files import read_csv_text
from sanitas.sources.parquet import overwrite_partitioned, write_tasks
from sanitas.sources.typed import TypeCheckError, typed_rows

# Spark's name for the directory of a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Versions that one number can tell apart, a bit for each.
VERSION_BLOCK = 62

# Keys with several versions that are sent to every task of a merge; more are joined by a shuffle.
BROADCAST_KEYS = 2_000_000

_LOG = (
    "number int, version string, table_name string, folder string, written array<string>, emptied array<string>, "
    "rows_received bigint, inserted bigint, changed bigint, stored_rows bigint"
)


@dataclass(frozen=True)
class Delivery:
    """One file of extract rows for one table."""

    name: str
    table_name: str
    path: str


class RegisterStore:
    """The register's current tables in ``store_dir``, with all their versions.

    One process at a time may publish; any number may read.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.dir = store_dir.rstrip("/")

    # ------------------------------------------------------------ reading

    def ledger(self) -> DataFrame:
        """What every publication did to every table it changed."""
        columns = ["number", "version", "table_name", "rows_received", "inserted", "changed", "stored_rows"]
        return read_if_present(self.spark, f"{self.dir}/published", _LOG).select(*columns)

    def versions(self) -> list[str]:
        """The published versions, oldest first."""
        return list(dict.fromkeys(r.version for r in self._log()))

    def table(self, name: str, version: str | None = None) -> DataFrame:
        """The table as of ``version``, by default the last one; empty if nothing was stored by then."""
        known = self.versions()
        if version is not None and version not in known:
            raise LookupError(f"version {version} is not published")
        return self._rows(name, self._places(name, version))

    def held_rows(self, name: str) -> DataFrame:
        """The table's stored rows, each once a block of versions, with those that hold it.

        Bit ``i`` of ``held`` stands for the version at place ``block * VERSION_BLOCK + i`` of ``versions()``.
        """
        spec, live = SPECS[name], {}
        for place, version in enumerate(self.versions()):
            block, bit = divmod(place, VERSION_BLOCK)
            for part, folder in self._places(name, version).items():
                live[part, folder, block] = live.get((part, folder, block), 0) | 1 << bit
        if not live:
            return self.spark.createDataFrame([], f"{spec.ddl}, block int, held bigint")
        part = _part_of(spec.partition_column).alias("_part")
        rows = self._read(name, sorted({(part, folder) for part, folder, _ in live})).select("*", part)
        places = self.spark.createDataFrame([(*k, v) for k, v in live.items()], "_part string, load string, block int, held bigint")
        return rows.join(F.broadcast(places), ["load", "_part"]).select(*spec.column_names, "block", "held")

    def _log(self) -> list:
        return sorted(read_if_present(self.spark, f"{self.dir}/published", _LOG).collect(), key=lambda r: r.number)

    def _places(self, name: str, version: str | None = None) -> dict[str, str]:
        """Which folder holds each date partition; a table without partitions has one, named by an empty text."""
        places: dict[str, str] = {}
        log = self._log()
        last = max((r.number for r in log if r.version == version), default=None)
        for row in log:
            if row.table_name == name and (last is None or row.number <= last):
                places.update(dict.fromkeys(row.written, row.folder))
                for part in row.emptied:
                    places.pop(part, None)
        return places

    def _rows(self, name: str, places: dict[str, str]) -> DataFrame:
        if not places:
            return self.spark.createDataFrame([], SPECS[name].ddl)
        return self._read(name, sorted(places.items())).select(*SPECS[name].column_names)

    def _read(self, name: str, places: list[tuple[str, str]]) -> DataFrame:
        """The rows of these partitions in these folders, with the folder as ``load``."""
        spec, base = SPECS[name], f"{self.dir}/data/{name}"
        paths = [
            f"{base}/load={folder}" + (f"/{spec.partition_column}={part}" if part else "") for part, folder in places
        ]
        return self.spark.read.schema(f"{spec.ddl}, load string").option("basePath", base).parquet(*paths)

    # ------------------------------------------------------------ publishing

    def publish(self, version: str, extracts: dict[str, DataFrame], whole: tuple[str, ...] = ()) -> bool:
        """Merge ``extracts`` into their tables and show the result as ``version``, all tables at once.

        Tables named in ``whole`` are replaced instead of merged.  A missing
        column or a value that does not fit its type raises before anything is
        written.  A version that is published already is left as it is; the
        answer tells whether there was anything to do.
        """
        log = self._log()
        if version in {r.version for r in log}:
            return False
        received = {name: _received(rows, name) for name, rows in extracts.items()}
        number, folder = max((r.number for r in log), default=0) + 1, uuid.uuid4().hex[:12]
        stored = {r.table_name: r.stored_rows for r in log}
        entries = []
        for name, (rows, count) in received.items():
            if name in whole:
                rows.write.parquet(f"{self.dir}/data/{name}/load={folder}")
                entry = ([""], [], count, count, 0, count)
            else:
                held = stored.get(name, 0)
                written, emptied, inserted, changed = self._merge(name, rows, count, held, folder)
                entry = (written, emptied, count, inserted, changed, held + inserted)
            entries.append((number, version, name, folder, *entry))
        # One file, so readers see all entries or none.
        self.spark.createDataFrame(entries, _LOG).coalesce(1).write.mode("append").parquet(f"{self.dir}/published")
        return True

    def _merge(
        self, name: str, incoming: DataFrame, received: int, stored: int, folder: str
    ) -> tuple[list[str], list[str], int, int]:
        """Write the partitions that ``incoming`` changes; ``(written, emptied, inserted, changed)``.

        Only keys that came more than once or are stored already have versions to
        compare.  All other rows are written as they are.
        """
        spec, places = SPECS[name], self._places(name)
        key, date = spec.primary_key[0], spec.partition_column
        part = _part_of(date).alias("part")
        touched = {r[0] for r in incoming.select(part).distinct().collect()}
        repeated = incoming.groupBy(key).count().where("count > 1").select(key, F.lit(None).cast("string").alias("part"))
        if places:
            # The partitions that hold older versions, found without reading the tables.
            held = self._keys(name, places).join(incoming.select(key), key, "left_semi")
            repeated = repeated.unionByName(held)
        repeated = _stored(repeated)
        touched |= {r[0] for r in repeated.where("part IS NOT NULL").select("part").distinct().collect()}
        old = self._rows(name, {p: f for p, f in places.items() if p in touched})

        several = _stored(repeated.select(key).distinct().withColumn("_several", F.lit(True)))
        if several.count() <= BROADCAST_KEYS:
            several = F.broadcast(several)
        rows = old.withColumn("_held", F.lit(True)).unionByName(incoming.withColumn("_held", F.lit(False)))
        rows = rows.join(several, key, "left").withColumn("_several", F.coalesce("_several", F.col(key).isNull()))

        others = [c for c in spec.column_names if c not in (key, "extract_date")]
        compared = rows.where("_several").select(key, F.struct("extract_date", *others).alias("row"), "_held")
        newest = compared.groupBy(key).agg(
            F.max("row").alias("row"), F.max(F.when(F.col("_held"), F.col("row"))).alias("old"), F.count_if(~F.col("_held")).alias("_came")
        )
        same = reduce(lambda a, b: a & b, [F.col(f"row.{c}").eqNullSafe(F.col(f"old.{c}")) for c in others])
        change = F.when(F.col("old").isNull(), "inserted").when(~same, "changed")
        columns = [F.col(c) if c == key else F.col(f"row.{c}").alias(c) for c in spec.column_names]
        newest = _stored(newest.select(*columns, change.alias("_change"), "_came"))
        counts = newest.agg(
            F.count_if(F.col("_change") == "inserted").alias("inserted"), F.count_if(F.col("_change") == "changed").alias("changed"),
            F.coalesce(F.sum("_came"), F.lit(0)).alias("came"),
        ).first()

        single = rows.where(~F.col("_several")).withColumn("_change", F.when(~F.col("_held"), "inserted"))
        merged = single.select(*spec.column_names, "_change").unionByName(newest.drop("_came"))
        target = f"{self.dir}/data/{name}/load={folder}"
        if date:
            # Nobody reads the folder before it is published, so tasks may put their files in place themselves.
            direct = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
            overwrite_partitioned(merged.drop("_change"), target, date, [key], write_tasks(self.spark, stored + received), direct)
            new = merged.where(F.col("_change").isNotNull()).select(key, part)
            new.write.parquet(f"{self.dir}/keys/{name}/load={folder}")
        else:
            merged.drop("_change").write.parquet(target)
        written = sorted(r[0] for r in self.spark.read.schema(spec.ddl).parquet(target).select(part).distinct().collect())
        emptied = sorted(touched & set(places) - set(written))
        return written, emptied, received - counts["came"] + counts["inserted"], counts["changed"]

    def _keys(self, name: str, places: dict[str, str]) -> DataFrame:
        """The key and partition of every stored row, and maybe of versions before it."""
        spec = SPECS[name]
        key = spec.primary_key[0]
        if not spec.partition_column:
            return self._rows(name, places).select(key, F.lit("").alias("part"))
        index = self.spark.read.schema(f"{key} bigint, part string, load string").parquet(f"{self.dir}/keys/{name}")
        return index.where(F.col("load").isin(sorted(set(places.values())))).select(key, "part")


def _part_of(date: str | None) -> Column:
    """The directory value of a row's partition; an empty text in a table without partitions."""
    return F.coalesce(F.col(date).cast("string"), F.lit(NULL_PARTITION)) if date else F.lit("")


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to a folder of this run, so that they are computed once and their size is known."""
    path = run_folder(rows.sparkSession, "merge")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _received(extract: DataFrame, name: str) -> tuple[DataFrame, int]:
    """The typed rows and their number; raises if a column is missing or a value does not fit its type."""
    typed = _stored(typed_rows(extract, SPECS[name], "_bad"))
    found = typed.agg(F.count(F.lit(1)).alias("n"), F.sum("_bad").alias("bad")).first()
    if found["bad"]:
        raise TypeCheckError(f"{name}: {found['bad']} values do not fit their declared types")
    return typed.drop("_bad"), found["n"]


def merge_deliveries(store: RegisterStore, deliveries: list[Delivery]) -> DataFrame:
    """Merge delivered files in the given order; returns the ledger.

    Every line of a file, its header too, is wrapped in one pair of quotes.
    Files merged before are skipped, so a run that stopped goes on with the
    first one missing.  A file that does not fit its table is refused whole and
    ends the run; those before it stay merged.
    """
    for delivery in deliveries:
        if delivery.name not in store.versions():
            rows = read_csv_text(store.spark, delivery.path, wrapped=True)
            store.publish(delivery.name, {delivery.table_name: rows})
    return store.ledger()


def publish_years(store: RegisterStore, extracts: dict[str, DataFrame]) -> None:
    """Publish one version for each calendar year of extracts, oldest first, with the whole vaccine table."""
    dated = [name for name in extracts if name != VACCINE.name]
    days = reduce(DataFrame.unionByName, [extracts[name].select("extract_date") for name in dated])
    for year in sorted(r[0] for r in days.select(F.year("extract_date")).distinct().collect() if r[0] is not None):
        loaded = {name: extracts[name].where(F.year("extract_date") == year) for name in dated}
        store.publish(str(year), {**loaded, VACCINE.name: extracts[VACCINE.name]}, whole=(VACCINE.name,))


# References between the tables that are delivered daily; they can break for a while.
_CHECKED = {"episode": ("person_id", PERSON.name), "status": ("vaccination_id", "episode")}


def version_report(store: RegisterStore) -> DataFrame:
    """Rows of every table in every version, and how many refer to a row that the same version lacks.

    A row that several versions share is looked up once for all of them.
    """
    tables = {name: store.held_rows(name) for name in SPECS}
    known = [(v, *divmod(place, VERSION_BLOCK)) for place, v in enumerate(store.versions())]
    every = store.spark.createDataFrame([(v, block, 1 << bit) for v, block, bit in known], "version string, _block int, bit bigint")
    parts = []
    for name, rows in tables.items():
        lacking = F.lit(0).cast("bigint")
        if name in _CHECKED:
            column, parent = _CHECKED[name]
            found = tables[parent].groupBy("block", column).agg(F.bit_or("held").alias("found"))
            keys = rows.groupBy("block", "held", column).agg(F.count(F.lit(1)).alias("n"))
            counts = keys.join(found, ["block", column], "left")
            absent = F.col("held").bitwiseAND(F.bitwise_not(F.coalesce("found", F.lit(0))))
            lacking = F.when(F.col(column).isNull(), lacking).otherwise(absent)
        else:
            counts = rows.groupBy("block", "held").agg(F.count(F.lit(1)).alias("n"))
        groups = counts.groupBy("block", "held", lacking.alias("lacking")).agg(F.sum("n").alias("n"))
        holds = (F.col("block") == F.col("_block")) & (F.col("held").bitwiseAND(F.col("bit")) != 0)
        missing = F.sum(F.when(F.col("lacking").bitwiseAND(F.col("bit")) != 0, F.col("n")))
        parts.append(every.join(groups, holds, "left").groupBy("version").agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"), F.coalesce(missing, F.lit(0)).alias("missing"),
        ).select(
            F.col("version").cast("int").alias("version"), F.lit(name).alias("table_name"), F.col("n_rows").cast("bigint"),
            (F.col("missing") if name in _CHECKED else F.lit(None)).cast("bigint").alias("unmatched"),
        ))
    return reduce(DataFrame.unionByName, parts)


def register_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the register year by year into a new store, then read every version back."""
    store = RegisterStore(spark, run_folder(spark, "register-versions"))
    publish_years(store, read_extracts(spark, data_dir))
    return version_report(store)
