import glob
import os

import pytest

from sanitas.functions.lab_fields import REQUIRED_COLUMNS
from sanitas.plans import lab
from sanitas.plans.reference_sql import reference_sql

SQL_CHECKED = [
    "lab_report",
    "lab_results_all",
    "lab_row_errors",
    "lab_report_errors",
    "lab_file_status",
    "ct_values",
    "lab_report_ordered",
    "lab_tests_by_day",
    "lab_turnaround",
    "shared_case_numbers",
    "lab_error_summary",
    "lab_report_csv",
]


# Made-up feed rows for the tests below; every person and value is invented.
HEADER = ",".join(REQUIRED_COLUMNS)


def _row(case="C1", first="Ann", dob="07/03/1980", coll="1/2/2022", test="2/2/2022", ct="RSV: 7", street="1 Main St",
         arrival=""):
    vals = [case, first, "Lee", dob, "F", "", street, "Town", "0800", "NT", coll, test, "PCR", "Swab",
            "", arrival, "", ct, "Pos", "Neg", "Neg"]
    return ",".join(vals)


def _feed(spark, files):
    rows = []
    for name, lines in files.items():
        for i, text in enumerate(lines, start=1):
            rows.append((name, i, f'"{text}"\r'))
    return lab.LabFeed(spark.createDataFrame(rows, "feed_file string, line_no bigint, line string"))


CT_CASES = [
    ("Flu A: 31; RSV: 12; COVID-19: 25", (25, 12, 31, None)),
    ("RSV:7", (None, 7, None, None)),
    ("RSV:  007;Flu A: N/A", (None, 7, None, None)),
    ("", (None, None, None, None)),
    ("RSV: N/A; RSV: 7", (None, None, None, "ct_duplicate_key")),
    ("RSV: 7;", (None, None, None, "ct_syntax")),
    (" RSV: 7", (None, None, None, "ct_syntax")),
    ("RSV: 7 ; Flu A: 9", (None, None, None, "ct_syntax")),
    ("RSV: 7.5", (None, None, None, "ct_syntax")),
    ("RSV: -7", (None, None, None, "ct_syntax")),
    ("RSV:", (None, None, None, "ct_syntax")),
    ("rsv: 7", (None, None, None, "ct_syntax")),
    ("Flu B: 9", (None, None, None, "ct_syntax")),
    ("RSV:\u00a07", (None, None, None, "ct_syntax")),  # a non-breaking space is not white space here
    ("RSV: 99999999999999999999", (None, None, None, "ct_overflow")),
    ("RSV: 9223372036854775807", (None, 9223372036854775807, None, None)),
]


def test_ct_cases(spark):
    feed = _feed(spark, {"f.csv": [HEADER] + [_row(case=f"C{i}", ct=ct) for i, (ct, _) in enumerate(CT_CASES)]})
    got = {r.line_no: (r.covid19, r.rsv, r.influenzaAB, r.ct_code) for r in feed.ct_values().collect()}
    assert got == {i + 2: want for i, (_, want) in enumerate(CT_CASES)}


DATE_CASES = [
    ("07/03/2021", True), ("7/3/2021", True), (" 7/3/2021 ", True), ("29/2/2020", True),
    ("31/02/2021", False), ("2021-03-07", False), ("7/3/2021x", False), ("", False), ("7/3/21", False),
]


def test_date_cases(spark):
    feed = _feed(spark, {"f.csv": [HEADER] + [_row(case=f"C{i}", dob=d) for i, (d, _) in enumerate(DATE_CASES)]})
    got = {r.line_no: r.format_code for r in feed.row_errors().collect()}
    want = {i + 2: "bad_date" for i, (_, ok) in enumerate(DATE_CASES) if not ok}
    assert got == want


def test_gate_and_stages(spark):
    files = {
        "clean.csv": [HEADER, _row("A"), _row("B"), _row("A"), _row("C")],
        "dates_hide_ct.csv": [HEADER, _row("A"), _row("B", dob="31/02/2001"), _row("C"), _row("D", ct="RSV: x")],
        "two_ct.csv": [HEADER, _row("A"), _row("B", ct="RSV: 1; RSV: 2"), _row("C"), _row("D", ct="RSV;")],
        "missing.csv": [HEADER.replace(",Ct Values", ""), _row("A")],
        "header_only.csv": [HEADER],
        "short.csv": [HEADER, _row("A") + ",extra", "", _row("B")],
    }
    feed = _feed(spark, files)
    status = {r.feed_file: (r.accepted, r.format_errors, r.ct_errors, r.report_rows, r.data_lines) for r in feed.file_status().collect()}
    assert status["clean.csv"] == (True, 0, 0, 3, 4)
    assert status["dates_hide_ct.csv"] == (False, 1, 1, 0, 4)
    assert status["two_ct.csv"] == (False, 0, 2, 0, 4)
    assert status["missing.csv"] == (False, 0, 0, 0, 1)
    assert status["header_only.csv"] == (True, 0, 0, 0, 0)
    assert status["short.csv"] == (False, 1, 0, 0, 2)
    errors = {(r.feed_file, r.line_no): (r.stage, r.column, r.value, r.code) for r in feed.gated_errors().collect()}
    assert errors == {
        ("dates_hide_ct.csv", 3): (1, "DOB", "31/02/2001", "bad_date"),
        ("two_ct.csv", 3): (2, "Ct Values", "RSV: 1; RSV: 2", "ct_duplicate_key"),
        ("two_ct.csv", 5): (2, "Ct Values", "RSV;", "ct_syntax"),
        ("missing.csv", 1): (1, "Ct Values", None, "missing_column"),
        ("short.csv", 2): (1, None, None, "bad_field_count"),
    }
    assert {r.feed_file for r in feed.report().collect()} == {"clean.csv"}


def test_report_merges_projection_equal_rows(spark):
    files = {"f.csv": [
        HEADER,
        _row("A", ct="RSV: 7; Flu A: N/A", arrival="nonsense"),
        _row("A", ct="RSV: 007"),
        _row("A", first="Bob"),
        _row("A", first="Bob", ct="RSV: 7"),
    ]}
    rows = _feed(spark, files).report_ordered().collect()
    assert sorted((r.first, r.last_line_no, r.position) for r in rows) == [("Ann", 3, 2), ("Bob", 5, 1)]


def test_reordered_and_extra_columns_bind_by_name(spark):
    cols = list(reversed(REQUIRED_COLUMNS)) + ["Lab Notes"]
    base = dict(zip(REQUIRED_COLUMNS, _row("A").split(",")))
    base["Lab Notes"] = "note"
    reordered = ",".join(base[c] for c in cols)
    plain = _feed(spark, {"f.csv": [HEADER, _row("A")]}).report().drop("feed_file").collect()
    moved = _feed(spark, {"f.csv": [",".join(cols), reordered]}).report().drop("feed_file").collect()
    assert plain == moved


def test_positions_are_consecutive_across_blocks(spark):
    from sanitas.operators.ranking import positions
    df = spark.createDataFrame([("a", i * 3) for i in range(1000)] + [("b", 5)], "g string, v bigint")
    got = positions(df, "g", "v", descending=True, block=64).collect()
    a = sorted((r.v, r.position) for r in got if r.g == "a")
    assert [p for _, p in a] == list(range(1000, 0, -1))
    assert [r.position for r in got if r.g == "b"] == [1]


def test_csv_report_bytes(spark, scratch):
    files = {"f.csv": [HEADER, _row("A", street="1 Main St"), _row("B", first=" Bo", ct="")]}
    feed = _feed(spark, files)
    out = os.path.join(scratch, "reports")
    lab.write_report_csv(feed.report_csv_lines(), out)
    (path,) = glob.glob(os.path.join(out, "feed_file=f.csv", "part-*"))
    with open(path, "rb") as fh:
        data = fh.read()
    assert data == (
        b"case_number,first,surname,dob,gender,mobile,street,suburb,postcode,state,collection_date,testDate,"
        b"testType,specimen_type,covid19,rsv,influenzaAB\r\n"
        b"B, Bo,Lee,1980-03-07,F,,1 Main St,Town,0800,NT,2022-02-01,2022-02-02,PCR,Swab,,,\r\n"
        b"A,Ann,Lee,1980-03-07,F,,1 Main St,Town,0800,NT,2022-02-01,2022-02-02,PCR,Swab,,7,\r\n"
    )


def test_csv_field_quoting(spark):
    from pyspark.sql import functions as F

    from sanitas.functions.lab_fields import csv_field
    df = spark.createDataFrame([("a,b",), ('say "hi"',), ("",), (None,), (" x ",)], "v string")
    assert [r[0] for r in df.select(csv_field(F.col("v"))).collect()] == ['"a,b"', '"say ""hi"""', "", "", " x "]


def test_quantiles_within_rank_bounds(spark, sf_mid):
    import duckdb

    got = {r.pathogen: r for r in lab.ct_quantiles(spark, sf_mid).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW lab_lines AS SELECT * FROM read_parquet('{sf_mid}/lab_lines.parquet')")
    results = con.execute(reference_sql("lab_results_all")).fetchall()
    for idx, name in ((14, "covid19"), (15, "rsv"), (16, "influenzaAB")):
        vals = sorted(r[idx] for r in results if r[idx] is not None)
        row = got[name]
        assert row.n == len(vals)
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            below = sum(1 for x in vals if x < v) / len(vals)
            at_or_below = sum(1 for x in vals if x <= v) / len(vals)
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def test_written_csv_reads_back_as_lines(spark, sf_mid):
    direct = lab.LabFeed(spark.read.parquet(f"{sf_mid}/lab_lines.parquet")).report_csv_lines()
    written = lab.lab_report_csv(spark, sf_mid)
    assert written.exceptAll(direct).count() == 0 and direct.exceptAll(written).count() == 0


def test_range_positions_with_a_hot_group_and_sparse_order(spark):
    from sanitas.operators.ranking import range_positions
    # Made-up rows: one group holds most rows, order values are sparse.
    rows = [("hot", i * 1_000_003) for i in range(2000)] + [(f"g{k}", k * 7 + j * 999_999_937) for k in range(50) for j in range(3)]
    df = spark.createDataFrame(rows, "g string, v bigint")
    got = {(r.g, r.v): r.position for r in range_positions(df, ["g"], ["v"], num_partitions=17).collect()}
    want = {}
    for g in {g for g, _ in rows}:
        for i, v in enumerate(sorted(v for gg, v in rows if gg == g)):
            want[(g, v)] = i + 1
    assert got == want
