"""Comparing and repairing stored copies, on register rows made up for the test."""

import datetime

import pytest
from pyspark.sql import functions as F

from sanitas.plans.register import EPISODE
from sanitas.plans.table_copies import DigestedTable, compare, repair

START = datetime.date(2021, 1, 15)


def episode(i, **changes):
    row = {
        "vaccination_id": i, "person_id": i % 7, "vaccine_id": 101, "vaccination_date": START + datetime.timedelta(30 * (i % 12)),
        "site": "Clinic", "provider": None, "lot_number": "L1", "extract_date": START,
    }
    return tuple({**row, **changes}.values())


@pytest.fixture()
def stored(spark, scratch):
    def store(name, rows):
        table = DigestedTable(spark, f"{scratch}/{name}", EPISODE)
        table.write(spark.createDataFrame(rows, EPISODE.ddl))
        return table
    return store


def differences(found):
    return {r.vaccination_id: (r.difference, r.changed_columns) for r in found.rows.collect()}


def same(a, b):
    return a.table().exceptAll(b.table()).isEmpty() and b.table().exceptAll(a.table()).isEmpty()


def test_finds_and_repairs_every_kind_of_difference(stored):
    rows = {i: episode(i) for i in range(200)}
    rows[5] = episode(5, vaccination_date=None)
    held = dict(rows)
    del held[17]
    held[30] = episode(30, site="clinic ")
    held[31] = episode(31, provider="Clinic", site=None)  # the same values, but in other columns
    held[5] = episode(5)
    held[900] = episode(900, vaccination_date=datetime.date(1999, 1, 1))  # alone in its month
    original, copy = stored("original", list(rows.values())), stored("copy", list(held.values()))
    found = compare(original, copy)
    assert differences(found) == {
        17: ("missing", None), 30: ("changed", "site"), 31: ("changed", "site,provider"),
        5: ("changed", "vaccination_date"), 900: ("extra", None),
    }
    repair(copy, found)
    assert same(original, copy)
    again = compare(original, copy)
    assert again.months == [] and differences(again) == {}


def test_reads_only_months_that_differ(stored):
    rows = [episode(i) for i in range(200)]
    original, copy = stored("original", rows), stored("copy", rows[:-1])
    found = compare(original, copy)
    month = rows[-1][3].strftime("%Y-%m")
    assert found.months == [month] and differences(found) == {199: ("missing", None)}
    files = original.blocks(found.months).select(F.input_file_name()).distinct().collect()
    assert files and all(f"month={month}" in f[0] for f in files)


def test_a_stopped_repair_is_finished_by_the_next(stored, monkeypatch):
    rows = [episode(i) for i in range(100)]
    original, copy = stored("original", rows), stored("copy", rows[1:])
    found = compare(original, copy)
    with monkeypatch.context() as patched:
        patched.setattr(copy, "refresh_digests", lambda months: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            repair(copy, found)
    found = compare(original, copy)
    assert found.months == copy.unsure_months() != []
    assert differences(found) == {}
    repair(copy, found)
    assert copy.unsure_months() == [] and compare(original, copy).months == []


def test_empty_tables(stored):
    original, copy = stored("original", [episode(1)]), stored("copy", [])
    assert differences(compare(copy, stored("other", []))) == {}
    repair(copy, compare(original, copy))
    assert same(original, copy)
    repair(copy, compare(stored("empty", []), copy))
    assert copy.table().isEmpty()
