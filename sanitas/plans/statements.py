"""Immunisation history statements: every person's vaccinations in order, stored so that one person's is quickly found."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.operators.ranking import range_positions
from sanitas.plans.register import VACCINE, current_episodes, current_people, current_statuses
from sanitas.session import run_folder
from sanitas.sources.tables import read_table

STATEMENT_COLUMNS = [
    "person_id", "line", "first_name", "last_name", "dob", "vaccination_id", "vaccination_date", "vaccine_name",
    "dose", "status",
]


def statement_lines(episodes: DataFrame, people: DataFrame, vaccines: DataFrame, statuses: DataFrame) -> DataFrame:
    """One line per episode, numbered per person by date (unknown dates last), then vaccination.

    ``dose`` numbers a person's lines with the same vaccine name; ``status`` is
    the vaccination's newest.  A person or vaccine that is unknown leaves its
    columns null.  The dimension tables have one row per key.

    Lines are numbered in ranges, not one person a task, as the placeholder for
    unmatched recipients can hold a large share of all episodes.
    """
    latest = statuses.groupBy("vaccination_id").agg(F.max_by("vaccine_status", F.struct("extract_date", "status_id")).alias("status"))
    lines = (
        episodes.select("vaccination_id", "person_id", "vaccine_id", "vaccination_date")
        .join(latest, "vaccination_id", "left")
        .join(vaccines.select("vaccine_id", "vaccine_name"), "vaccine_id", "left")
        .withColumn("undated", F.col("vaccination_date").isNull())
    )
    order = ["undated", "vaccination_date", "vaccination_id"]
    lines = range_positions(lines, ["person_id"], order, position_col="line")
    named = range_positions(lines.where("vaccine_name is not null"), ["person_id", "vaccine_name"], ["line"], position_col="dose")
    unnamed = lines.where("vaccine_name is null").withColumn("dose", F.lit(None).cast("bigint"))
    return (
        named.unionByName(unnamed)
        .join(people.select("person_id", "first_name", "last_name", "dob"), "person_id", "left")
        .select(*STATEMENT_COLUMNS)
    )


class StatementStore:
    """Stored statements, sorted by person over many files, with an index of the people in each file."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.lines_dir = f"{store_dir.rstrip('/')}/lines"
        self.index_dir = f"{store_dir.rstrip('/')}/index"

    def write(self, lines: DataFrame, files: int | None = None) -> None:
        """Store ``lines`` in about ``files`` files (one for each shuffle partition if not given)."""
        keys = ["person_id", "line"]
        files = files or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        lines.repartitionByRange(files, *keys).sortWithinPartitions(*keys).write.mode("overwrite").parquet(self.lines_dir)
        people = self.lines().groupBy(F.col("_metadata.file_path").alias("file")).agg(
            F.min("person_id").alias("first_person"), F.max("person_id").alias("last_person")
        )
        people.write.mode("overwrite").parquet(self.index_dir)

    def lines(self) -> DataFrame:
        return self.spark.read.parquet(self.lines_dir)

    def statement(self, person_id: int) -> DataFrame:
        """One person's lines in order; only files that can hold them are opened."""
        index = self.spark.read.parquet(self.index_dir)
        files = [r.file for r in index.where(F.lit(person_id).between(F.col("first_person"), F.col("last_person"))).collect()]
        if not files:
            return self.lines().limit(0)
        return self.spark.read.parquet(*files).where(F.col("person_id") == person_id).orderBy("line")


def immunisation_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every person's statement in a fresh folder and return all lines."""
    # People are stored first: Spark splits a very frequent person only in a join with a stored table.
    people_dir = run_folder(spark, "statement-people")
    current_people(spark, data_dir).write.parquet(people_dir)
    store = StatementStore(spark, run_folder(spark, "statements"))
    store.write(statement_lines(
        current_episodes(spark, data_dir), spark.read.parquet(people_dir),
        read_table(spark, data_dir, VACCINE.source), current_statuses(spark, data_dir),
    ))
    return store.lines()
