from sanitas.operators.components import connected_components, star_links
from sanitas.operators.ranking import range_positions
from sanitas.operators.sequence import previous_in_group
from pyspark.sql import Window
from pyspark.sql import functions as F


def components_of(spark, n, pairs):
    links = spark.createDataFrame(pairs, "src long, dst long")
    return {r.id: r.component for r in connected_components(spark.range(n), links).collect()}


def test_long_chain_in_descending_order(spark):
    n = 1001
    chain = [0, *range(n - 1, 0, -1)]
    assert set(components_of(spark, n, list(zip(chain, chain[1:]))).values()) == {0}


def test_components_with_odd_links(spark):
    got = components_of(spark, 8, [(3, 1), (1, 3), (3, 3), (4, 3), (6, 7), (None, 2), (5, None)])
    assert got == {0: 0, 1: 1, 2: 2, 3: 1, 4: 1, 5: 5, 6: 6, 7: 6}
    assert components_of(spark, 2, []) == {0: 0, 1: 1}


def test_range_operators_match_windows_on_many_rows(spark):
    rows = spark.range(200_000).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500).alias("g"),
        F.xxhash64("id").alias("o"),
        F.concat(F.lit("spare"), F.col("id")).alias("spare"),
    )
    w = Window.partitionBy("g").orderBy("o")
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            got = range_positions(rows, ["g"], ["o"], 16)
            want = rows.withColumn("position", F.row_number().over(w).cast("bigint"))
            assert got.count() == 200_000
            assert got.exceptAll(want.select(got.columns)).count() == 0
            got = previous_in_group(rows, ["g"], ["o"], ["o"], 16)
            want = rows.withColumn("previous_o", F.lag("o").over(w))
            assert got.count() == 200_000
            assert got.exceptAll(want.select(got.columns)).count() == 0
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")


def test_a_value_that_most_records_hold_is_split(spark):
    """Without broadcasts, the join of a very frequent value runs in several tasks."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.files.maxPartitionBytes": "128KB",
        "spark.sql.files.openCostInBytes": "1KB",
    }
    # Ids that compress badly, so that the frequent value is large in the shuffle too.
    records = spark.range(200_000).select(
        F.xxhash64("id").alias("id"), F.when(F.col("id") % 5 > 0, "0400").otherwise(F.col("id").cast("string")).alias("phone")
    )
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        links = star_links(records, "id", ["phone"])
        assert len(links.collect()) == 160_000 - 1
        assert "skew=true" in links._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)
