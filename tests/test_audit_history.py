"""Audits by day, in any order of delivery, against auditing all rows up to each day."""

import datetime as dt
import random

from pyspark.sql import functions as F

from sanitas.operators.constraints import run_constraints
from sanitas.plans import register
from sanitas.plans.audit_history import AuditHistory


def extracts_of(spark):
    """Made-up extracts of five days with repeated keys, nulls and parents that arrive late."""
    draw = random.Random(2)
    day = lambda: dt.date(2022, 1, draw.randint(1, 5))
    people = [(draw.choice([None, *range(6)]), "a", "b", draw.choice([None, dt.date(1990, 1, 1)]), *[None] * 4, day()) for _ in range(12)]
    episodes = [(draw.choice([None, *range(12)]), draw.choice([None, *range(9)]), draw.choice([101, 199]), draw.choice([None, dt.date(2022, 1, 1)]), "s", "p", "l", day()) for _ in range(25)]
    statuses = [(draw.randint(0, 20), draw.randint(0, 14), draw.choice([None, "x"]), None, day()) for _ in range(25)]
    return {
        "person": spark.createDataFrame(people, register.PERSON.ddl), "vaccine": spark.createDataFrame([(101, "v", None)], register.VACCINE.ddl),
        "episode": spark.createDataFrame(episodes, register.EPISODE.ddl), "status": spark.createDataFrame(statuses, register.STATUS.ddl),
    }


def test_every_day_equals_a_full_audit(spark, scratch):
    extracts = extracts_of(spark)

    def delivered(*days):
        dates = [dt.date(2022, 1, d) for d in days]
        return {n: e if n == "vaccine" else e.where(F.col("extract_date").isin(dates)) for n, e in extracts.items()}

    history = AuditHistory(spark, f"{scratch}/history")
    for days in ([1, 2], [4], [1, 3, 4, 5], [5]):
        history.run(delivered(*days))
    found = {(r.extract_date.day, r.constraint_name): r.n_violations for r in history.table().collect()}
    assert len(found) == 5 * 11
    for day in (2, 3, 5):
        full = run_constraints(delivered(*range(1, day + 1)), register.audit_constraints()).collect()
        assert {r.constraint_name: r.n_violations for r in full} == {c: n for (d, c), n in found.items() if d == day}
