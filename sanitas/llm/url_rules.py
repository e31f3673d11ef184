"""Allow and block rules for URLs, matched by a sort-merge range join.

A host written with its labels in reverse order starts with the reversed host
of every domain above it.  A rule's host therefore covers one interval of the
sorted hosts, and intervals are either nested or apart.  A sweep over the
sorted hosts and interval ends keeps the stack of rule hosts that are active
at each point; a URL then takes the longest rule of that stack which its path
starts with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sanitas.operators.ranges import stored_ranges

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty if it is null or has no ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))
    return F.translate(host, _UPPER, _LOWER), path


def _reversed(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def _active_rules(rules: DataFrame) -> DataFrame:
    """``(key, active)``: from ``key`` on, up to the next one, these rules' hosts cover all hosts."""
    own = rules.groupBy(_reversed(F.col("host")).alias("start")).agg(
        F.sort_array(F.collect_set(F.struct("path", "host", "verdict"))).alias("rules")
    )
    labels = F.split("start", r"\.", -1)
    above = F.transform(
        F.sequence(F.lit(1), F.size(labels) - 1), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit("."))
    )
    covering = own.select("start", F.explode(above).alias("above")).join(
        own.select(F.col("start").alias("above"), "rules"), "above"
    )

    def stack(condition: Column) -> Column:
        return F.flatten(F.collect_list(F.when(condition, F.col("rules"))))

    stacks = covering.groupBy("start").agg(
        stack(F.lit(True)).alias("inside"), stack(F.col("above") != F.col("start")).alias("after")
    )
    # "/" follows "." in the byte order, so it ends the interval of all names below a host.
    end = F.concat(F.expr("left(start, length(start) - 1)"), F.lit("/"))
    return stacks.select(F.col("start").alias("key"), F.col("inside").alias("active")).unionByName(
        stacks.select(end.alias("key"), F.col("after").alias("active"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(id_col, host, path, rule, verdict)`` for every row of ``pages``.

    ``rules`` has ``host`` and ``path``, with the host in lower case, and
    ``verdict``.  A rule fits its host and all subdomains if the URL's path
    starts with the rule's; the one with the longest host and path wins, ties
    going to the longer host, then to the greater verdict.  Where none fits,
    ``rule`` is null and ``verdict`` is ``default``.  A URL that is null or has
    no ``://`` has an empty host and path and fits no rule.  Repeated rows, null
    ids and other columns do no harm; an empty table gives an empty result.
    """
    host, path = url_parts(F.col(url_col))
    urls = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))

    # Every host passes the sweep once, however many pages it has.
    hosts = urls.where("host != ''").select("host").distinct().select(_reversed(F.col("host")).alias("key"), "host")
    marks = _active_rules(rules.where("host != ''")).withColumn("host", F.lit(None).cast("string"))
    points = stored_ranges(hosts.withColumn("active", F.lit(None).cast(marks.schema["active"].dataType)).unionByName(marks), ["key"])
    last = F.last("active", ignorenulls=True)
    here = last.over(Window.partitionBy("_pid").orderBy("key", F.col("host").isNotNull()).rowsBetween(Window.unboundedPreceding, 0))
    # What is still active at the end of a partition: one row for each.
    ends = points.where("host is null").groupBy("_pid").agg(F.max_by("active", "key").alias("active"))
    parts = points.select("_pid").distinct().join(ends, "_pid", "left")
    carried = parts.select("_pid", last.over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    swept = (
        points.withColumn("here", here)
        .where("host is not null")
        .join(carried, "_pid")
        .select("host", F.coalesce("here", "carried").alias("active"))
        .where(F.size("active") > 0)
    )

    fitting = F.filter("active", lambda rule: F.startswith(F.col("path"), rule["path"]))
    ranked = F.transform(
        fitting,
        lambda rule: F.struct(
            (F.length(rule["host"]) + F.length(rule["path"])).alias("size"),
            F.length(rule["host"]).alias("host_size"),
            rule["verdict"].alias("verdict"),
            F.concat(rule["host"], rule["path"]).alias("rule"),
        ),
    )
    judged = urls.join(swept, "host", "left").withColumn("best", F.array_max(ranked))
    return judged.select(
        id_col, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
