"""Reading large CSV files in parts although quoted fields hold line breaks.

Files are divided wherever Spark likes, also inside a quoted field.  Whether a
line begins inside quotes depends on all quotes before it, so every part first
counts its lines and quotes.  Chained in order, these counts tell each part's
first line number and whether it begins inside quotes.  The parts are then read
again, each on its own; a record that runs over the end of a part is put
together from what each part holds of it.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sanitas.sources.typed import TypeCheckError, type_violations, typed_select
from sanitas.specs import TableSpec

# Pieces of records: whether the piece begins and ends its record.
_PIECE = "path string, line_no long, begins boolean, ends boolean, record string"
_FIELDS = pa.schema([("path", pa.string()), ("line_no", pa.int64()), ("fields", pa.list_(pa.string()))])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the lines of each part to records; only the first and last piece of a part can be incomplete."""
    part, number, begins, held = None, 0, True, []
    rows: list[tuple] = []

    def close(ends: bool) -> None:
        nonlocal held, number
        rows.append((part[0], number, begins, ends, "\n".join(held)))
        number, held = number + len(held), []

    for batch in batches:
        for path, start, first_line, inside, line in zip(*(column.to_pylist() for column in batch.columns)):
            if (path, start) != part:
                if held:
                    close(ends=False)
                part, number, begins = (path, start), first_line, not inside
                odd = inside
            held.append(line)
            odd ^= line.count('"') % 2 == 1
            if not odd:
                close(ends=True)
                begins = True
        if rows:
            yield _batch(rows)
            rows.clear()
    if held:
        close(ends=False)
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.bool_(), pa.bool_(), pa.string()]
    names = ["path", "line_no", "begins", "ends", "record"]
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)


def _split_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        fields = pa.array(list(csv.reader(batch["record"].to_pylist(), strict=True)), pa.list_(pa.string()))
        yield pa.record_batch([batch["path"], batch["line_no"], fields], schema=_FIELDS)


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``(path, line_no, fields)``: every record of the headed CSV files under ``path``, headers included.

    Lines end with a line feed; one inside quotes belongs to its field, like
    everything else there, and a doubled quote stands for one.  ``line_no`` is
    the physical line on which the record begins, from 1.  An empty field is an
    empty text, quoted or not.  Lines without any character are left out.  A
    record has to fit a task; nothing else does.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), "value"
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    parts = lines.groupBy("path", "start").agg(F.count(F.lit(1)).alias("n"), F.sum(quotes).alias("quotes"))
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    chained = parts.select(
        "path", "start", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1).alias("first_line"),
        (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1).alias("inside"),
    )
    # One short row for each part of a file; a broadcast keeps the lines in order.
    placed = lines.join(F.broadcast(chained), ["path", "start"]).select("path", "start", "first_line", "inside", "value")
    pieces = placed.mapInArrow(_pieces, _PIECE)

    # Pieces of one record follow each other, so it begins at the last beginning up to them.
    broken = pieces.where(~(F.col("begins") & F.col("ends")))
    up_to_here = Window.partitionBy("path").orderBy("line_no")
    slim = broken.select("path", "line_no", F.last(F.when(F.col("begins"), F.col("line_no")), True).over(up_to_here).alias("first"))
    joined = (
        broken.join(slim, ["path", "line_no"]).groupBy("path", "first")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "record"))).alias("parts"))
        .select("path", F.col("first").alias("line_no"), F.array_join("parts.record", "\n").alias("record"))
    )
    whole = pieces.where("begins AND ends").select("path", "line_no", "record").unionByName(joined)
    return whole.where("record != ''").mapInArrow(_split_fields, "path string, line_no long, fields array<string>")


def read_csv_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """The declared columns with their types and ``line_no``, from one CSV file or files that share a header.

    Columns are bound by the header's names.  A missing column, a record with
    another number of fields, or a value that does not fit its type raises.
    """
    records = read_csv_records(spark, path)
    header = records.where("line_no = 1").first()
    if header is None:
        raise TypeCheckError(f"{path}: no header line")
    names = header["fields"]
    rows = records.where("line_no > 1")
    named = rows.select("line_no", F.size("fields").alias("_n"), *[F.get("fields", F.lit(i)).alias(n) for i, n in enumerate(names)])
    bad = named.agg(type_violations(named, spec) + F.count_if(F.col("_n") != len(names))).first()[0]
    if bad:
        raise TypeCheckError(f"{spec.name}: {bad} values or records do not fit the declared columns")
    typed = TableSpec(spec.name, (*spec.columns, ("line_no", "bigint")))
    return typed_select(named, typed)
