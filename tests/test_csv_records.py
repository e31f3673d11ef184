"""CSV records with quoted line breaks, for any division of the file; contents made up for the test."""

import csv
import io
import random

import pytest

from sanitas.sources.csv_records import read_csv_records, read_csv_table
from sanitas.sources.typed import TypeCheckError
from sanitas.specs import TableSpec

ANSWERS = TableSpec("answers", (("id", "bigint"), ("answer", "string")))


@pytest.mark.parametrize("part_bytes", [7, 64, 100_000])
def test_same_records_however_the_file_is_divided(spark, scratch, part_bytes):
    draw = random.Random(4)
    answers = ["".join(draw.choices(['a', '"', ",", "\n", "\r", " ", "é"], k=draw.randint(0, 30))) for _ in range(40)]
    answers += ["\n" * 50, ""]
    text = "answer,id\n" + "".join('"{}",{}\n'.format(a.replace('"', '""'), i) for i, a in enumerate(answers))
    with open(f"{scratch}/a.csv", "w", newline="", encoding="utf-8") as file:
        file.write(text)
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", 0)
    try:
        found = {r.id: (r.answer, r.line_no) for r in read_csv_table(spark, f"{scratch}/a.csv", ANSWERS).collect()}
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    line, want = 2, {}
    for i, answer in enumerate(answers):
        want[i] = (answer, line)
        line += 1 + answer.count("\n")
    assert found == want
    assert [row for row in csv.reader(io.StringIO(text, newline=""))][1] == [answers[0], "0"]


def test_files_that_do_not_fit(spark, scratch):
    for name, text in {"empty": "", "short": 'id,answer\n1\n', "type": 'id,answer\nx,"a"\n', "column": "id\n1\n"}.items():
        with open(f"{scratch}/{name}.csv", "w", newline="") as file:
            file.write(text)
        with pytest.raises(TypeCheckError):
            read_csv_table(spark, f"{scratch}/{name}.csv", ANSWERS)
    assert read_csv_records(spark, f"{scratch}/short.csv").count() == 2
