"""Vaccination records for research, in which nobody is described more closely than many people share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sanitas.plans.register import current_episodes, current_people
from sanitas.session import run_folder

DESCRIPTION = ["level", "postcode", "birth_decade", "gender", "people"]


def describe_people(people: DataFrame, k: int) -> DataFrame:
    """``person_id`` and its ``DESCRIPTION``, for everyone whom at least ``k`` people can share one with.

    Three levels are tried in turn: postcode, decade of birth and gender; the
    postcode's first character, decade and gender; the decade alone.  Only people
    not described before count at a level.  Nulls are equal to each other.

    People alike at the first level stay alike at the others, so the levels are
    worked out on one row for each such group, not on people.
    """
    cell = F.struct("postcode", F.floor(F.year("dob") / 10).cast("int").alias("decade"), "gender")
    placed = people.select("person_id", cell.alias("cell"))
    groups = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).select(
        "cell", "n", F.lit(None).cast("int").alias("level"), F.lit(None).cast("bigint").alias("people")
    )
    nothing, year = F.lit(None).cast("string"), (F.col("cell.decade") * 10).cast("int")
    keys = [
        (F.col("cell.postcode"), F.col("cell.gender")),
        (F.substring("cell.postcode", 1, 1), F.col("cell.gender")),
        (nothing, nothing),
    ]
    for level, (postcode, gender) in enumerate(keys, start=1):
        alike = Window.partitionBy(postcode, F.col("cell.decade"), gender)
        groups = groups.withColumn("sharing", F.sum(F.when(F.col("level").isNull(), F.col("n"))).over(alike))
        chosen = F.col("level").isNull() & (F.col("sharing") >= k)
        groups = groups.select(
            "cell", "n", F.when(chosen, level).otherwise(F.col("level")).alias("level"),
            F.when(chosen, F.col("sharing")).otherwise(F.col("people")).alias("people"),
        )
    postcode, gender = (
        F.when(F.col("level") == 1, keys[0][i]).when(F.col("level") == 2, keys[1][i]) for i in (0, 1)
    )
    described = groups.where("level is not null").select(
        "cell", "level", postcode.alias("postcode"), year.alias("birth_decade"), gender.alias("gender"), "people"
    )
    # A struct whose fields are null is not null itself, so equal cells join whatever they lack.
    return placed.join(described, "cell").select("person_id", *DESCRIPTION)


def research_extract(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Current episodes of known people, with the month, the vaccine and a description shared by ``k`` people or more."""
    episodes = current_episodes(spark, data_dir).select("person_id", "vaccine_id", "vaccination_date")
    vaccinated = current_people(spark, data_dir).join(episodes.select("person_id").distinct(), "person_id", "left_semi")
    # Stored first: Spark splits a very frequent person only in a join with a stored table.
    folder = run_folder(spark, "described-people")
    describe_people(vaccinated, k).write.parquet(folder)
    return episodes.join(spark.read.parquet(folder), "person_id").select(
        *DESCRIPTION, "vaccine_id", F.trunc("vaccination_date", "month").alias("month")
    )
