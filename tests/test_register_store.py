"""The register store on deliveries and extracts made up for the test."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sanitas.plans import register, register_store
from sanitas.plans.reference_sql import reference_sql
from sanitas.plans.register_store import Delivery, RegisterStore, merge_deliveries, publish_years, register_versions
from sanitas.sources.typed import TypeCheckError
from tests.oracle import assert_same_rows

HEADER = "status_id,vaccination_id,vaccine_status,date_given,extract_date"


def delivery(folder, name, lines, table="status"):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as file:
        file.write("".join(f'"{line}"\n' for line in lines))
    return Delivery(name, table, path)


def test_deliveries_merge_once_and_move_rows_between_dates(spark, scratch):
    first = delivery(scratch, "a", [
        HEADER, "1,10,Pending,2020-01-01,2020-01-02", '2,20,"a ""quoted"" text",2020-01-01,2020-01-02', "3,30,,,2020-01-02",
        "1,10,Pending,2020-01-01,2020-01-02",
    ])
    # Both quoted fields lie next to the wrapping quotes; row 3 leaves the partition without a date empty.
    second = delivery(scratch, "b", [
        "vaccine_status,status_id,vaccination_id,extract_date,date_given",
        '"Done, at last",3,30,2021-01-02,"2020-05-05"', "Pending,1,10,2021-01-02,2020-01-01", " new ,4,40,2021-01-02,2020-05-05",
    ])
    store = RegisterStore(spark, f"{scratch}/store")
    merge_deliveries(store, [first])
    ledger = merge_deliveries(store, [first, second])
    assert sorted(map(tuple, ledger.collect())) == [(1, "a", "status", 4, 3, 0, 3), (2, "b", "status", 3, 1, 1, 4)]
    rows = {r.status_id: r for r in store.table("status").collect()}
    assert len(rows) == 4 and rows[2].vaccine_status == 'a "quoted" text' and rows[4].vaccine_status == " new "
    assert (rows[3].vaccine_status, rows[3].date_given) == ("Done, at last", dt.date(2020, 5, 5))
    assert rows[1].extract_date == dt.date(2021, 1, 2)
    assert store.table("status", "a").where("date_given IS NULL").count() == 1
    assert store.table("status").where("date_given IS NULL").count() == 0
    merge_deliveries(store, [first, second])
    assert store.ledger().count() == 2


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_repeated_and_stored_keys_are_compared_and_others_pass(spark, scratch, monkeypatch, broadcast_keys):
    monkeypatch.setattr(register_store, "BROADCAST_KEYS", broadcast_keys)
    store, day = RegisterStore(spark, f"{scratch}/store"), dt.date(2020, 1, 1)

    def publish(version, *rows):
        made_up = [(key, 10, status, given and day.replace(day=given), day.replace(day=came)) for key, status, given, came in rows]
        store.publish(version, {"status": spark.createDataFrame(made_up, register.STATUS.ddl)})

    publish("1", (1, "a", 1, 2), (1, "b", 2, 3), (2, "a", 1, 2), (2, "a", 1, 2), (3, "a", None, 2), (4, "a", 9, 9), (None, "a", 1, 2), (None, "b", 1, 2))
    # Key 1 moves, 2 only comes again, 3 gets a date, 4 is older than what is stored, 5 comes twice.
    publish("2", (1, "b", 5, 4), (2, "a", 1, 4), (3, "a", 5, 4), (4, "z", 1, 4), (5, "a", 1, 4), (5, "b", 1, 4), (6, "a", 1, 4))
    assert sorted(tuple(r)[3:] for r in store.ledger().collect()) == [(7, 2, 2, 7), (8, 5, 0, 5)]
    found = {(r.status_id, r.vaccine_status, r.date_given and r.date_given.day, r.extract_date.day) for r in store.table("status").collect()}
    assert found == {(1, "b", 5, 4), (2, "a", 1, 4), (3, "a", 5, 4), (4, "a", 9, 9), (5, "b", 1, 4), (6, "a", 1, 4), (None, "b", 1, 2)}
    assert store.table("status").count() == 7 and store.table("status", "1").count() == 5


def test_only_touched_partitions_are_written(spark, scratch):
    rows = [(i, i, "x", dt.date(2020, 1, 1 + i % 3), dt.date(2020, 2, 1)) for i in range(9)]
    extract = spark.createDataFrame(rows, register.STATUS.ddl)
    store = RegisterStore(spark, f"{scratch}/store")
    store.publish("1", {"status": extract})
    moved = extract.where("status_id = 0").withColumn("date_given", F.lit(dt.date(2020, 1, 2))).withColumn(
        "extract_date", F.lit(dt.date(2020, 3, 1))
    )
    store.publish("2", {"status": moved})
    written = [r for r in store._log() if r.version == "2"][0].written
    assert written == ["2020-01-01", "2020-01-02"]
    assert store.table("status").groupBy("date_given").count().where("count = 4").count() == 1


def test_files_that_do_not_fit_are_refused_whole(spark, scratch):
    good = delivery(scratch, "good", [HEADER, "1,10,x,2020-01-01,2020-01-02"])
    late = delivery(scratch, "late", [HEADER, "3,10,x,2020-01-01,2020-01-02"])
    store = RegisterStore(spark, f"{scratch}/store")
    for lines in ([HEADER, "2,10,x,2020-01-01,2020-01-02", "x2,10,x,2020-01-01,2020-01-02"], ["status_id,vaccination_id", "2,10"]):
        bad = delivery(scratch, f"bad{len(lines)}", lines)
        with pytest.raises(TypeCheckError):
            merge_deliveries(store, [good, bad, late])
        assert store.versions() == ["good"] and store.table("status").count() == 1
    merge_deliveries(store, [good, late])
    assert store.versions() == ["good", "late"] and store.table("status").count() == 2


def test_a_load_that_stops_leaves_the_last_version(spark, scratch, monkeypatch):
    def extracts(year):
        person = [(1, f"Name{year}", "L", None, None, None, None, None, dt.date(year, 1, 1))]
        episode = [(year, 1, 101, dt.date(year, 1, 1), "s", "p", "l", dt.date(year, 1, 2))]
        return {
            "person": spark.createDataFrame(person, register.PERSON.ddl),
            "episode": spark.createDataFrame(episode, register.EPISODE.ddl),
        }

    store = RegisterStore(spark, f"{scratch}/store")
    store.publish("2020", extracts(2020))
    merge = RegisterStore._merge

    def stopping(self, name, *args):
        result = merge(self, name, *args)
        if name == "episode":
            raise RuntimeError("stopped for the test")
        return result

    monkeypatch.setattr(RegisterStore, "_merge", stopping)
    with pytest.raises(RuntimeError):
        store.publish("2021", extracts(2021))
    monkeypatch.undo()
    assert store.versions() == ["2020"]
    assert store.table("person").first().first_name == "Name2020" and store.table("episode").count() == 1
    assert store.publish("2021", extracts(2021)) and not store.publish("2021", extracts(2021))
    assert store.table("person").first().first_name == "Name2021" and store.table("episode").count() == 2
    assert store.table("person", "2020").first().first_name == "Name2020" and store.table("episode", "2020").count() == 1
    with pytest.raises(LookupError):
        store.table("person", "2019")


def test_rows_shared_by_versions_are_counted_in_each(spark, scratch, monkeypatch):
    # Two versions a block, so that the third one begins another.
    monkeypatch.setattr(register_store, "VERSION_BLOCK", 2)
    store, day = RegisterStore(spark, f"{scratch}/store"), dt.date(2020, 1, 1)

    def status(key, vaccination):
        return spark.createDataFrame([(key, vaccination, "x", day.replace(day=key), day)], register.STATUS.ddl)

    episode = spark.createDataFrame([(20, 1, 101, day, "s", "p", "l", day)], register.EPISODE.ddl)
    store.publish("1", {"status": status(1, 20)})
    store.publish("2", {"status": status(2, 30), "episode": episode})
    store.publish("3", {"status": status(3, None)})
    assert store.held_rows("status").count() == 3 + 2
    report = {(r.version, r.table_name): (r.n_rows, r.unmatched) for r in register_store.version_report(store).collect()}
    assert [report[v, "status"] for v in (1, 2, 3)] == [(1, 1), (2, 1), (3, 1)]
    assert [report[v, "episode"] for v in (1, 2, 3)] == [(0, 0), (1, 1), (1, 1)]
    assert report[3, "person"] == (0, None)


def test_versions_match_sql_and_the_current_tables(spark, sf_small, scratch):
    assert_same_rows(register_versions(spark, sf_small), reference_sql("register_versions"), sf_small)
    store, extracts = RegisterStore(spark, f"{scratch}/store"), register.read_extracts(spark, sf_small, ["status", "vaccine"])
    publish_years(store, extracts)
    current = register.current_statuses(spark, sf_small)
    assert store.table("status").exceptAll(current).count() == 0 == current.exceptAll(store.table("status")).count()
