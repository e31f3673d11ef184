"""Reports on result flags, on results made up for the test."""

import datetime
import math
import random

from sanitas.plans import lab_flags
from sanitas.plans.reference_sql import reference_sql
from tests.oracle import assert_same_rows

DAY = datetime.date(2022, 1, 1)
DDL = "postcode string, state string, collection_date date, flag_covid19 string, flag_rsv string, flag_influenzaAB string"


def test_matches_sql(spark, sf_small):
    for job in (lab_flags.lab_positivity, lab_flags.outbreak_windows):
        assert_same_rows(job(spark, sf_small), reference_sql(job.__name__), sf_small)


def best_run(days, span, longest):
    """The best run among all of up to ``longest`` days, empty days at the ends included."""
    total, best = len(days), None
    for first in range(span):
        for width in range(1, min(longest, span - first) + 1):
            c = sum(first <= d < first + width for d in days)
            e = total * width / span
            score = 0.0
            if c > e:
                score = c * math.log(c / e)
                if c < total:
                    score += (total - c) * math.log((total - c) / (total - e))
            key = (round(score, 9), -width, -first)
            if best is None or key > best[0]:
                best = key, (first, first + width - 1, c)
    return best[1]


def test_concentrated_days_match_all_runs(spark):
    rng = random.Random(5)
    span, positives, rows = 60, {}, []
    for postcode in ("0800", "2000", None):
        days = [rng.randrange(span) for _ in range(15)] + [rng.randrange(20, 26) for _ in range(6)]
        positives[postcode] = days
        rows += [(postcode, "NSW", DAY + datetime.timedelta(d), "Pos", "Neg", None) for d in days]
    rows += [("9999", "NSW", DAY + datetime.timedelta(d), "Neg", "", "pos") for d in (0, span - 1)]
    got = lab_flags.concentrated_days(spark.createDataFrame(rows, DDL), longest=10).collect()
    found = {r.postcode: ((r.first_day - DAY).days, (r.last_day - DAY).days, r.positives) for r in got}
    assert found == {p: best_run(days, span, 10) for p, days in positives.items()}


def test_even_positives_give_the_first_day(spark):
    rows = [("0800", "NT", DAY + datetime.timedelta(d), "Pos", "Inv", "Pos") for d in range(4)]
    got = lab_flags.concentrated_days(spark.createDataFrame(rows, DDL)).collect()
    assert {(r.pathogen, r.first_day, r.last_day, r.score) for r in got} == {
        ("covid19", DAY, DAY, 0.0), ("influenzaAB", DAY, DAY, 0.0)
    }
    assert lab_flags.concentrated_days(spark.createDataFrame([], DDL)).count() == 0
