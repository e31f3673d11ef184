"""Estimates of how many vaccinations recent days will have once late rows have arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sanitas.plans.register import EPISODE, current
from sanitas.sources.tables import read_table


def nowcast(episodes: DataFrame, as_of: str) -> DataFrame:
    """Per vaccination date: vaccinations reported by ``as_of``, their likely share of all, and the expected total.

    The chance that a vaccination arrives exactly ``k`` days late, if it arrives
    no later than that, is taken from all dates old enough to show it.  A date is
    complete as far as none of the longer delays still to come is likely.

    ``episodes`` holds the extracts.  Vaccinations are counted per delay and per
    date first; what follows handles one row a day, whatever the size of the register.
    """
    known = episodes.where(F.col("extract_date") <= F.lit(as_of).cast("date"))
    first = known.groupBy("vaccination_id").agg(F.min("extract_date").alias("first_extract"))
    dated = current(known, "episode").select("vaccination_id", "vaccination_date").join(first, "vaccination_id")
    counted = (
        dated.withColumn("delay", F.datediff("first_extract", "vaccination_date")).where("delay >= 0")
        .groupBy("vaccination_date", "delay").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("age", F.datediff(F.lit(as_of).cast("date"), "vaccination_date"))
    )
    # Of each number of days: vaccinations that late, and vaccinations that old.
    days = counted.select(F.explode(F.array(
        F.struct(F.col("delay").alias("day"), F.col("n").alias("late"), F.lit(0).cast("bigint").alias("old")),
        F.struct(F.col("age").alias("day"), F.lit(0).cast("bigint").alias("late"), F.col("n").alias("old")),
    )).alias("d")).groupBy("d.day").agg(F.sum("d.late").alias("late"), F.sum("d.old").alias("old"))

    ascending = Window.orderBy("day")
    # Younger vaccinations cannot have shown this delay yet; all of theirs are shorter.
    old_enough = F.sum("late").over(ascending.rowsBetween(Window.unboundedPreceding, 0)) - F.coalesce(
        F.sum("old").over(ascending.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    stays = F.when((F.col("day") >= 1) & (F.col("late") > 0), 1 - F.col("late") / F.col("old_enough")).otherwise(1.0)
    longer = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    chances = days.withColumn("old_enough", old_enough).withColumn("stays", stays).where("day >= 0").select(
        "day", "old", F.coalesce(F.product("stays").over(longer), F.lit(1.0)).alias("completeness")
    )
    return chances.where("old > 0").select(
        F.date_sub(F.lit(as_of).cast("date"), F.col("day")).alias("vaccination_date"),
        F.col("old").alias("reported"), "completeness",
        F.when(F.col("completeness") > 0, F.col("old") / F.col("completeness")).alias("expected"),
    )


def vaccination_nowcast(spark: SparkSession, data_dir: str, as_of: str = "2023-06-30") -> DataFrame:
    return nowcast(read_table(spark, data_dir, EPISODE.source), as_of)
