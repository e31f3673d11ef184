"""What the result flags of lab feeds say: weekly positivity, and days when positives pile up.

Lab reports carry Ct readings but drop the three flags that say whether a
sample was positive.  The jobs here bring the flags back beside the merged
results.  A result that was sent several times takes its flags from its last
line, so a corrected flag counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sanitas.functions.lab_fields import FLAG_COLUMNS
from sanitas.plans.lab import REPORT_COLUMNS, LabFeed
from sanitas.sources.tables import read_table

PATHOGENS = [out for _, out in FLAG_COLUMNS]
_FLAGS = [f"flag_{p}" for p in PATHOGENS]


def flagged_results(feed: LabFeed) -> DataFrame:
    """Accepted results across files, each once, with the flags of the last line that holds it.

    The last line is that of the greatest file name, then line number; lines
    that are equal in both are ordered by their flags.
    """
    last = F.max(F.struct("feed_file", "line_no", *_FLAGS))
    rows = feed.accepted_lines().groupBy(*REPORT_COLUMNS).agg(last.alias("_last"))
    return rows.select(*REPORT_COLUMNS, *[F.col(f"_last.{f}").alias(f) for f in _FLAGS])


def weekly_positivity(results: DataFrame) -> DataFrame:
    """Results by flag per week (its Monday), state and pathogen, and the positive share of the decided ones."""
    counts = []
    for p in PATHOGENS:
        counts += [F.count_if(F.col(f"flag_{p}") == flag).alias(f"{flag}_{p}") for flag in ("Pos", "Neg", "Inv")]
    weekly = results.groupBy(F.date_trunc("week", "collection_date").cast("date").alias("week"), "state").agg(
        F.count(F.lit(1)).alias("n"), *counts
    )
    stack = ", ".join(f"'{p}', Pos_{p}, Neg_{p}, Inv_{p}" for p in PATHOGENS)
    long = weekly.selectExpr(
        "week", "state", "n", f"stack({len(PATHOGENS)}, {stack}) as (pathogen, positive, negative, invalid)"
    )
    return long.select(
        "week", "state", "pathogen", "positive", "negative", "invalid",
        (F.col("n") - F.col("positive") - F.col("negative") - F.col("invalid")).alias("unreported"),
        F.try_divide("positive", F.col("positive") + F.col("negative")).alias("positivity"),
    )


def concentrated_days(results: DataFrame, longest: int = 28) -> DataFrame:
    """Per postcode and pathogen, the run of up to ``longest`` days that holds most more positives than expected.

    Positives are expected evenly over all days between the first and last
    collection of any result.  The log-likelihood ratio scores a run against
    that; the shortest, then earliest run wins a tie.  A best run always starts
    and ends on a day with a positive, as leaving out an empty day at its ends
    only lowers what is expected, so only those runs are scored.

    Results are first counted per postcode and day.  The windows therefore
    hold at most one row a day, however many results a postcode has.
    """
    daily = results.groupBy("postcode", F.unix_date("collection_date").cast("bigint").alias("day")).agg(
        *[F.count_if(F.col(f"flag_{p}") == "Pos").alias(p) for p in PATHOGENS]
    )
    span = daily.agg((F.max("day") - F.min("day") + 1).alias("days"))
    stack = ", ".join(f"'{p}', {p}" for p in PATHOGENS)
    positives = daily.selectExpr("postcode", "day", f"stack({len(PATHOGENS)}, {stack}) as (pathogen, n)").where("n > 0")

    group = Window.partitionBy("postcode", "pathogen")
    running = positives.select(
        "*",
        F.sum("n").over(group).alias("total"),
        F.sum("n").over(group.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)).alias("upto"),
    )
    ends = F.collect_list(F.struct("day", "upto")).over(group.orderBy("day").rangeBetween(0, longest - 1))
    runs = (
        running.withColumn("ends", ends).withColumn("end", F.explode("ends")).crossJoin(F.broadcast(span))
        .select(
            "postcode", "pathogen", "total", "days", "day",
            (F.col("end.day") - F.col("day") + 1).alias("width"),
            (F.col("end.upto") - F.col("upto") + F.col("n")).alias("c"),
        )
        .withColumn("e", F.col("total") * F.col("width") / F.col("days"))
    )
    c, e, total = F.col("c"), F.col("e"), F.col("total")
    outside = F.when(c < total, (total - c) * F.ln((total - c) / (total - e))).otherwise(0.0)
    scored = runs.withColumn("score", F.when(c > e, c * F.ln(c / e) + outside).otherwise(0.0))
    best = F.max(F.struct("score", (-F.col("width")).alias("w"), (-F.col("day")).alias("d"), "c", "e"))
    first, width = -F.col("b.d"), -F.col("b.w")
    return scored.groupBy("postcode", "pathogen", "total").agg(best.alias("b")).select(
        "postcode", "pathogen", "total",
        F.date_from_unix_date(first.cast("int")).alias("first_day"),
        F.date_from_unix_date((first + width - 1).cast("int")).alias("last_day"),
        F.col("b.c").alias("positives"), F.col("b.e").alias("expected"), F.col("b.score").alias("score"),
    )


# ---------------------------------------------------------------- queries


def lab_positivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly positive, negative, invalid and unreported results per state and pathogen."""
    return weekly_positivity(flagged_results(LabFeed(read_table(spark, data_dir, "lab_lines"))))


def outbreak_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days on which each postcode's positives were most concentrated, per pathogen."""
    return concentrated_days(flagged_results(LabFeed(read_table(spark, data_dir, "lab_lines"))))
