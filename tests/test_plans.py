"""Plan-level properties: built-in expressions only, and no whole-group windows on raw rows."""

import pytest

from sanitas.plans import lab, register, survey
from sanitas.plans.register import EPISODE, read_register_table
from sanitas.sources.parquet import overwrite_partitioned

JOBS = [
    (survey.response_overview, False),
    (survey.top_respondents, False),
    (survey.near_miss_answers, True),
    (register.episode_upsert, False),
    (register.dose_intervals, False),
    (register.coverage_by_postcode, False),
    (lab.lab_report_ordered, False),
    (lab.lab_results_all, False),
]


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job,uses_arrow", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_no_row_at_a_time_python(spark, sf_small, job, uses_arrow):
    plan = _plan(job(spark, sf_small))
    assert "BatchEvalPython" not in plan
    assert ("ArrowEvalPython" in plan) == uses_arrow


def test_dose_windows_are_cut_by_range_partition(spark, sf_small):
    plan = _plan(register.dose_intervals(spark, sf_small))
    # The stored range partitions are the groups, so a person's doses can lie in several.
    assert "hashpartitioning(_pid" in plan and "hashpartitioning(person_id" not in plan
    assert "windowspecdefinition(_pid" in plan


def test_report_positions_are_numbered_per_block(spark, sf_small):
    plan = _plan(lab.lab_report_ordered(spark, sf_small))
    assert "windowspecdefinition(feed_file" in plan and "_blk" in plan


def test_empty_fact_table_reads_back_with_declared_columns(spark, scratch):
    empty = spark.createDataFrame([], EPISODE.ddl)
    overwrite_partitioned(empty, f"{scratch}/episode", "vaccination_date", ["vaccination_id"])
    back = read_register_table(spark, scratch, "episode")
    assert back.columns == EPISODE.column_names and back.count() == 0
