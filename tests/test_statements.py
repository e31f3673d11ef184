from pyspark.sql import functions as F

from sanitas.plans.reference_sql import reference_sql
from sanitas.plans.statements import StatementStore, immunisation_statements
from tests.oracle import assert_same_rows


def test_statements_match_sql_and_one_is_found_in_few_files(spark, sf_small, scratch):
    lines = immunisation_statements(spark, sf_small)
    assert_same_rows(lines, reference_sql("immunisation_statements"), sf_small)

    store = StatementStore(spark, scratch)
    store.write(lines, files=16)
    person = lines.groupBy("person_id").count().where("count between 3 and 20").orderBy("person_id").first()
    found = store.statement(person.person_id)
    assert [r.line for r in found.collect()] == list(range(1, person["count"] + 1))
    assert len(found.inputFiles()) <= 2 < len(store.lines().inputFiles())
    assert store.statement(-1).isEmpty()


def test_a_person_over_several_files_is_whole(spark, scratch):
    lines = spark.range(1, 1001).select(F.lit(7).cast("bigint").alias("person_id"), F.col("id").alias("line"))
    store = StatementStore(spark, scratch)
    store.write(lines, files=8)
    assert [r.line for r in store.statement(7).collect()] == list(range(1, 1001))
