"""Estimates and research extracts made from the register."""

import pytest

from sanitas.plans import nowcast, research
from sanitas.plans.reference_sql import reference_sql
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("job", [nowcast.vaccination_nowcast, research.research_extract])
def test_matches_sql(spark, sf_mid, job):
    assert_same_rows(job(spark, sf_mid), reference_sql(job.__name__), sf_mid)


def test_people_are_described_as_closely_as_enough_share(spark):
    people = [(1, "2000", "1981-01-01", "F"), (2, "2000", "1989-12-31", "F"), (3, "2001", "1985-01-01", "F"),
              (4, "2999", "1985-01-01", "F"), (5, "3000", "1985-01-01", "M"), (6, None, None, None), (7, None, None, None)]
    rows = spark.createDataFrame(people, "person_id long, postcode string, dob string, gender string")
    got = {r[0]: tuple(r)[1:] for r in research.describe_people(rows.withColumn("dob", rows.dob.cast("date")), 2).collect()}
    closest, null = (1, "2000", 1980, "F", 2), (1, None, None, None, 2)
    assert got == {1: closest, 2: closest, 3: (2, "2", 1980, "F", 2), 4: (2, "2", 1980, "F", 2), 6: null, 7: null}


def test_late_rows_raise_recent_days_only(spark):
    # Made-up extracts: one of two vaccinations of each day arrives a day late.
    days = [f"2023-01-0{d}" for d in range(1, 8)]
    rows = [(2 * i + late, 1, 1, day, "2023-01-%02d" % (i + 1 + late)) for i, day in enumerate(days) for late in (0, 1)]
    ddl = "vaccination_id long, person_id long, vaccine_id long, vaccination_date string, extract_date string"
    extracts = spark.createDataFrame(rows, ddl).selectExpr(
        "vaccination_id", "person_id", "vaccine_id", "cast(vaccination_date as date) vaccination_date",
        "'' site", "'' provider", "'' lot_number", "cast(extract_date as date) extract_date",
    )
    got = {str(r[0]): tuple(r)[1:] for r in nowcast.nowcast(extracts, "2023-01-07").collect()}
    assert got["2023-01-07"] == (1, 0.5, 2.0) and got["2023-01-06"] == (2, 1.0, 2.0)
    assert nowcast.nowcast(extracts.limit(0), "2023-01-07").count() == 0
