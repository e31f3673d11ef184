import os

import pytest

from sanitas.sources.csv_files import read_csv_text
from sanitas.sources.text_lines import read_numbered_lines


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "w", newline="") as fh:
        for line in lines:
            fh.write(line + "\n")


@pytest.mark.parametrize("split_bytes", ["512", "4096", "134217728"])
def test_line_numbers_survive_many_splits(spark, scratch, split_bytes):
    # Made-up files: a big one with CR-terminated and blank lines, and small ones.
    big = [f'"row {i},{"x" * (i % 37)}"\r' if i % 50 else "\r" for i in range(3000)]
    _write(scratch, "big.csv", big)
    _write(scratch, "small.csv", ["a", "b", "", "c"])
    _write(scratch, "one.csv", ["only"])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        got = read_numbered_lines(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {("big.csv", i + 1, v) for i, v in enumerate(big)}
    want |= {("small.csv", i + 1, v) for i, v in enumerate(["a", "b", "", "c"])}
    want |= {("one.csv", 1, "only")}
    assert len(got) == len(want)
    assert {(r.feed_file, r.line_no, r.line) for r in got} == want


def test_wrapped_csv_reads_like_plain(spark, scratch):
    import datetime as dt

    from sanitas.plans.register import VACCINE, PERSON
    from sanitas.sources.csv_files import read_csv_text, read_csv_typed
    from sanitas.sources.typed import TypeCheckError

    # Made-up extract rows, written once plainly and once with every line wrapped in quotes.
    plain = ["vaccine_id,vaccine_name,manufacturer", "101,Alpha,Maker A", "102,Beta,", "103,Gamma,Maker B"]
    os.makedirs(os.path.join(scratch, "plain"))
    os.makedirs(os.path.join(scratch, "wrapped"))
    _write(os.path.join(scratch, "plain"), "v.csv", plain)
    _write(os.path.join(scratch, "wrapped"), "v.csv", [f'"{line}"\r' for line in plain])
    a = read_csv_typed(spark, os.path.join(scratch, "plain"), VACCINE).collect()
    b = read_csv_typed(spark, os.path.join(scratch, "wrapped"), VACCINE, wrapped=True).collect()
    assert sorted(a) == sorted(b) and len(a) == 3
    assert {r.vaccine_id: r.manufacturer for r in b}[102] is None
    # Leading zeros survive a typed read; a bad id fails it.
    os.makedirs(os.path.join(scratch, "people"))
    _write(os.path.join(scratch, "people"), "p.csv", [
        "person_id,first_name,last_name,dob,gender,postcode,phone,email,extract_date",
        "1,Ann,Lee,1980-03-07,F,0800,0400000001,a@x.org,2022-01-01",
    ])
    (row,) = read_csv_typed(spark, os.path.join(scratch, "people"), PERSON).collect()
    assert row.postcode == "0800" and row.phone == "0400000001" and row.dob == dt.date(1980, 3, 7)
    _write(os.path.join(scratch, "people"), "q.csv", [
        "person_id,first_name,last_name,dob,gender,postcode,phone,email,extract_date",
        "x1,Bo,Lee,1980-03-07,F,0800,0400000002,b@x.org,2022-01-01",
    ])
    with pytest.raises(TypeCheckError):
        read_csv_typed(spark, os.path.join(scratch, "people"), PERSON)
    assert read_csv_text(spark, os.path.join(scratch, "people")).count() == 2


def test_wrapping_quotes_come_off_lines_with_any_character(spark, scratch):
    # Made-up names that hold characters which some programs take for line ends.
    _write(scratch, "v.csv", ['"vaccine_id,vaccine_name,manufacturer"', '"1,a\u2028b,"', '"2,"c\u0085,",d"\r', '"'])
    rows = read_csv_text(spark, scratch, wrapped=True).where("vaccine_name IS NOT NULL").collect()
    assert sorted(map(tuple, rows)) == [("1", "a\u2028b", None), ("2", "c\u0085,", "d")]
