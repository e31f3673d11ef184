"""The register's audit after every daily extract, kept up to date from new extracts alone.

What a constraint says about a key depends only on how many rows hold the key
by a given day, and for references also on whether the parent has arrived.  So
each audited extract leaves small events behind: per constraint, key and day,
the number of rows.  A new extract's events are put beside the earlier ones of
the same keys, and what that changes in the number of violations is recorded by
day.  The sum of these signed changes up to a day is that day's audit.  Extracts
may come late and in any order.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sanitas.operators.constraints import Constraint
from sanitas.plans.register import SPECS, audit_constraints, read_extracts
from sanitas.session import checkpoint_root, read_if_present, run_folder

_EVENTS = "constraint_name string, key string, day date, n bigint, parent boolean"
_CHANGES = "constraint_name string, day date, change bigint"
_AUDITED = "table_name string, extract_date date, load string"
# Rows of a table without extract dates are there from the start.
START = "0001-01-01"


def _events(tables: dict[str, DataFrame], constraints: list[Constraint]) -> DataFrame:
    """Rows per constraint, key and day; required values need no key, only their null rows."""
    parts = []

    def add(rule: Constraint, table: str, column: str, parent: bool) -> None:
        if table in tables:
            rows, key = tables[table], F.col(column).cast("string")
            if rule.kind != "pk":
                rows = rows.where(F.col(column).isNull() if rule.kind == "nn" else F.col(column).isNotNull())
            parts.append(rows.groupBy(F.lit(rule.name).alias("constraint_name"), key.alias("key"), "day").agg(
                F.count(F.lit(1)).alias("n")).withColumn("parent", F.lit(parent)))

    for rule in constraints:
        add(rule, rule.table, rule.columns[0], parent=False)
        if rule.kind == "fk":
            add(rule, rule.parent, rule.parent_columns[0], parent=True)
    return reduce(DataFrame.unionByName, parts)


def _changes(events: DataFrame) -> DataFrame:
    """By how much each key's violations change on each day."""
    days = events.groupBy("constraint_name", "key", "day").agg(
        F.sum(F.when(F.col("parent"), 0).otherwise(F.col("n"))).alias("n"), F.max("parent").alias("parent")
    )
    # A key has one row for each of its days, however many rows of the table hold it.
    by_day = Window.partitionBy("constraint_name", "key").orderBy("day")
    rows, found = F.sum("n").over(by_day), F.max("parent").over(by_day)
    single = F.col("constraint_name").startswith("pk:") & F.col("key").isNotNull() & (F.col("rows") < 2)
    after = days.withColumn("rows", rows).withColumn("found", found).withColumn(
        "violations", F.when(single | F.col("found"), 0).otherwise(F.col("rows"))
    )
    change = F.col("violations") - F.coalesce(F.lag("violations").over(by_day), F.lit(0))
    return after.select("constraint_name", "day", change.alias("change"))


class AuditHistory:
    """Audits of the register after each extract, stored in ``history_dir``."""

    def __init__(self, spark: SparkSession, history_dir: str, constraints: list[Constraint] | None = None):
        self.spark = spark
        self.dir = history_dir.rstrip("/")
        self.constraints = constraints or audit_constraints()

    def _audited(self) -> DataFrame:
        return read_if_present(self.spark, f"{self.dir}/audited", _AUDITED)

    def _stored(self, name: str, ddl: str) -> DataFrame:
        """Rows of all finished loads; what a stopped one left is not read."""
        loads = [r[0] for r in self._audited().select("load").distinct().collect()]
        if not loads:
            return self.spark.createDataFrame([], ddl)
        return self.spark.read.schema(ddl).parquet(*[f"{self.dir}/{name}/{load}" for load in sorted(loads)])

    def run(self, extracts: dict[str, DataFrame]) -> None:
        """Audit the extracts that are new, per table and extract date; earlier ones are not read again."""
        checkpoint_root(self.spark)
        waiting, dates = {}, []
        known = {(r.table_name, r.extract_date) for r in self._audited().collect()}
        for name, rows in extracts.items():
            dated = "extract_date" in SPECS[name].column_names
            rows = rows.withColumn("day", F.col("extract_date") if dated else F.lit(START).cast("date"))
            new = [r[0] for r in rows.select("day").distinct().collect() if r[0] is not None and (name, r[0]) not in known]
            if new:
                done = [day for table, day in known if table == name]
                waiting[name] = rows.where(~F.col("day").isin(done)) if done else rows
                dates += [(name, day) for day in new]
        if not dates:
            return
        load = uuid.uuid4().hex[:12]
        events = _events(waiting, self.constraints).where(F.col("day").isNotNull()).checkpoint()
        touched = events.select(F.col("constraint_name").alias("_rule"), F.col("key").alias("_key")).distinct()
        stored = self._stored("events", _EVENTS)
        same = stored["constraint_name"].eqNullSafe(F.col("_rule")) & stored["key"].eqNullSafe(F.col("_key"))
        earlier = stored.join(touched, same, "left_semi")
        before = _changes(earlier).withColumn("change", -F.col("change"))
        changes = _changes(earlier.unionByName(events)).unionByName(before)
        summed = changes.groupBy("constraint_name", "day").agg(F.sum("change").cast("bigint").alias("change"))
        events.write.parquet(f"{self.dir}/events/{load}")
        summed.where("change != 0").write.parquet(f"{self.dir}/changes/{load}")
        record = self.spark.createDataFrame([(*d, load) for d in dates], _AUDITED)
        record.coalesce(1).write.mode("append").parquet(f"{self.dir}/audited")

    def table(self) -> DataFrame:
        """``(extract_date, table_name, constraint_name, n_violations)`` for every audited date and constraint."""
        days = self._audited().select(F.col("extract_date").alias("day")).distinct()
        rules = self.spark.createDataFrame([(c.table, c.name) for c in self.constraints], "table_name string, constraint_name string")
        # One row for each date and constraint.
        grid = F.broadcast(rules).crossJoin(days).withColumn("change", F.lit(0).cast("bigint"))
        changes = self._stored("changes", _CHANGES).join(F.broadcast(rules), "constraint_name")
        daily = grid.unionByName(changes).groupBy("table_name", "constraint_name", "day").agg(F.sum("change").alias("change"))
        so_far = F.sum("change").over(Window.partitionBy("constraint_name").orderBy("day"))
        return daily.select(F.col("day").alias("extract_date"), "table_name", "constraint_name", so_far.alias("n_violations")).where(
            F.col("extract_date") > F.lit(START).cast("date")
        )


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of every register constraint after each day's extracts."""
    history = AuditHistory(spark, run_folder(spark, "audit-history"))
    history.run(read_extracts(spark, data_dir))
    return history.table()
