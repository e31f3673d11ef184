"""Every job that has a plain-SQL statement agrees with it on tables full of nulls and repeats."""

import pytest

from sanitas.plans import lab, lab_flags, nowcast, register, register_store, research, statements, survey
from sanitas.plans.reference_sql import reference_sql, reference_sql_names
from tests.oracle import assert_same_rows

MODULES = (survey, register, register_store, lab, lab_flags, statements, nowcast, research)


def _job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", reference_sql_names())
def test_odd_tables_match_sql(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_same_rows(_job(name)(spark, odd), reference_sql(name), odd)
