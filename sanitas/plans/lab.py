"""Lab-result feeds: repair, validate and gate each file, then report.

A feed file arrives as lines, every line (header included) wrapped in quotes
and ending in CR.  Each file is one batch:

1. lines are repaired (wrapping quotes and CRs removed) and blank ones skipped;
2. line 1 is the header; fields bind by exact header name, in any order,
   extra columns ignored; a file lacking one of the 21 required columns is
   rejected outright;
3. each data line gets a *format* verdict (field count, then the three
   day/month/year dates) and a *Ct* verdict (the packed ``Ct Values`` field);
4. a file with any error is rejected as a whole and produces only its error
   list, format errors hiding Ct errors; an accepted file produces its
   report: 17 columns, equal rows merged.

Only per-file verdicts (one small row per file) are broadcast; line data is
shuffled only to merge equal rows and to number report rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.functions.lab_fields import (
    CT_FIELD,
    CT_KEYS,
    DATE_COLUMNS,
    FLAG_COLUMNS,
    REPORT_TEXT_COLUMNS,
    REQUIRED_COLUMNS,
    csv_field,
    ct_value,
    ct_verdict,
    dmy_date,
    unwrap_line,
)
from sanitas.operators.ranking import positions
from sanitas.session import checkpoint_root, run_folder, spread
from sanitas.sources.tables import read_table
from sanitas.sources.text_lines import number_scanned_lines, scan_with_ids

REPORT_COLUMNS = [out for _, out in REPORT_TEXT_COLUMNS] + [out for _, out in CT_KEYS]
_DATE_OUTPUTS = {"dob", "collection_date", "testDate"}
_POS = {name: f"_pos{i}" for i, name in enumerate(REQUIRED_COLUMNS)}


def repaired(lines: DataFrame) -> DataFrame:
    """``(feed_file, line_no, text)`` for every line, repaired; blank lines keep an empty text."""
    return lines.select("feed_file", "line_no", unwrap_line(F.col("line")).alias("text"))


def file_layouts(lines: DataFrame) -> DataFrame:
    """One row per file from its header line: field count and position of each required column.

    ``missing_column`` is the first required column the header lacks (null
    when it has them all) and ``header_ok`` says whether it has them all.
    """
    header = repaired(lines.where(F.col("line_no") == 1))
    names = F.split(F.col("text"), ",", -1)
    positions_ = [F.array_position(names, F.lit(c)).cast("int").alias(_POS[c]) for c in REQUIRED_COLUMNS]
    layout = header.select("feed_file", F.size(names).alias("n_fields"), *positions_)
    missing = F.coalesce(*[F.when(F.col(_POS[c]) == 0, F.lit(c)) for c in REQUIRED_COLUMNS])
    return layout.withColumn("missing_column", missing).withColumn("header_ok", F.col("missing_column").isNull())


def classify(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Every non-blank data line with its verdicts and its projected report values.

    Columns: ``feed_file, line_no, header_ok, format_code, format_column,
    format_value, ct_code, ct_raw``, the 17 report columns and the raw result
    flags ``flag_covid19, flag_rsv, flag_influenzaAB``.  The line is split once
    and each field, date and Ct verdict is computed once, in successive
    projections, so no expression is evaluated repeatedly.
    """
    data = (
        spread(lines.where(F.col("line_no") > 1))
        .select("feed_file", "line_no", unwrap_line(F.col("line")).alias("text"))
        .where(F.col("text") != "")
    )
    j = data.join(layouts, "feed_file")
    needed = [name for name, _ in REPORT_TEXT_COLUMNS] + [CT_FIELD] + [name for name, _ in FLAG_COLUMNS]
    split = j.select(
        "feed_file", "line_no", "header_ok", "n_fields", *[_POS[n] for n in needed],
        F.split(F.col("text"), ",", -1).alias("_fields"),
    )
    fld = {n: f"_f{i}" for i, n in enumerate(needed)}
    fields = split.select(
        "feed_file", "line_no", "header_ok",
        (F.size("_fields") == F.col("n_fields")).alias("_count_ok"),
        *[F.when(F.col(_POS[n]) > 0, F.get(F.col("_fields"), F.col(_POS[n]) - 1)).alias(fld[n]) for n in needed],
    )
    dated = fields.select(
        "*",
        *[dmy_date(F.col(fld[c])).alias(f"_d{i}") for i, c in enumerate(DATE_COLUMNS)],
        F.when(F.col("_count_ok"), ct_verdict(F.col(fld[CT_FIELD]))).alias("ct_code"),
    )
    count_ok = F.col("_count_ok")
    fmt_code = F.when(~count_ok, F.lit("bad_field_count"))
    fmt_col = F.when(~count_ok, F.lit(None).cast("string"))
    fmt_val = F.when(~count_ok, F.lit(None).cast("string"))
    date_of = {c: F.col(f"_d{i}") for i, c in enumerate(DATE_COLUMNS)}
    for c in DATE_COLUMNS:
        bad = date_of[c].isNull()
        fmt_code = fmt_code.when(bad, F.lit("bad_date"))
        fmt_col = fmt_col.when(bad, F.lit(c))
        fmt_val = fmt_val.when(bad, F.col(fld[c]))
    valid_ct = count_ok & F.col("ct_code").isNull()
    projected = []
    for name, out in REPORT_TEXT_COLUMNS:
        projected.append((date_of[name] if out in _DATE_OUTPUTS else F.col(fld[name])).alias(out))
    for key, out in CT_KEYS:
        projected.append(F.when(valid_ct, ct_value(F.col(fld[CT_FIELD]), key)).alias(out))
    return dated.select(
        "feed_file",
        "line_no",
        "header_ok",
        fmt_code.alias("format_code"),
        fmt_col.alias("format_column"),
        fmt_val.alias("format_value"),
        "ct_code",
        F.col(fld[CT_FIELD]).alias("ct_raw"),
        *projected,
        *[F.col(fld[name]).alias(f"flag_{out}") for name, out in FLAG_COLUMNS],
    )


def file_verdicts(layouts: DataFrame, classified: DataFrame) -> DataFrame:
    """Per file: header_ok, missing_column, data_lines, format_errors, ct_errors, accepted."""
    counts = classified.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("format_code").isNotNull()).alias("_fmt"),
        F.count_if(F.col("ct_code").isNotNull()).alias("_ct"),
    )
    j = layouts.select("feed_file", "header_ok", "missing_column").join(counts, "feed_file", "left")
    ok = F.col("header_ok")
    fmt = F.when(ok, F.coalesce("_fmt", F.lit(0))).otherwise(0).cast("bigint")
    ct = F.when(ok, F.coalesce("_ct", F.lit(0))).otherwise(0).cast("bigint")
    return j.select(
        "feed_file",
        "header_ok",
        "missing_column",
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        fmt.alias("format_errors"),
        ct.alias("ct_errors"),
        (ok & (fmt == 0) & (ct == 0)).alias("accepted"),
    )


class LabFeed:
    """The parsed feed: layouts, classified lines and the per-file gate.

    The layouts and the parsed lines are made once and stored in the shared
    checkpoint folder, from which the gate and every output read them.
    """

    def __init__(self, lines: DataFrame):
        checkpoint_root(lines.sparkSession)
        self.layouts = file_layouts(lines).checkpoint()
        self.classified = classify(lines, self.layouts).checkpoint()
        self.verdicts = file_verdicts(self.layouts, self.classified)

    def accepted_lines(self) -> DataFrame:
        gate = self.verdicts.where("accepted").select("feed_file")
        return self.classified.join(gate, "feed_file", "left_semi")

    def report(self) -> DataFrame:
        """One row per distinct report row of each accepted file."""
        return self.accepted_lines().select("feed_file", *REPORT_COLUMNS).distinct()

    def report_ordered(self) -> DataFrame:
        """The report with ``last_line_no`` and ``position`` (1 = the row seen last in the file)."""
        rows = self.accepted_lines().groupBy("feed_file", *REPORT_COLUMNS).agg(
            F.max("line_no").alias("last_line_no")
        )
        return positions(rows, "feed_file", "last_line_no", descending=True).select(
            "feed_file", *REPORT_COLUMNS, "last_line_no", "position"
        )

    def row_errors(self) -> DataFrame:
        """Every faulty line of every file with both verdicts, ungated."""
        faulty = (
            self.classified.where("header_ok")
            .where(F.col("format_code").isNotNull() | F.col("ct_code").isNotNull())
            .select("feed_file", "line_no", "format_code", "ct_code")
        )
        missing = self.layouts.where(~F.col("header_ok")).select(
            "feed_file", F.lit(1).cast("bigint").alias("line_no"),
            F.lit("missing_column").alias("format_code"), F.lit(None).cast("string").alias("ct_code"),
        )
        return faulty.unionByName(missing)

    def gated_errors(self) -> DataFrame:
        """The errors that reject files: format errors if a file has any, else its Ct errors."""
        v = self.verdicts.where(F.col("header_ok") & ~F.col("accepted")).select("feed_file", "format_errors")
        lines = self.classified.join(v, "feed_file")
        stage1 = lines.where((F.col("format_errors") > 0) & F.col("format_code").isNotNull()).select(
            "feed_file", "line_no", F.lit(1).alias("stage"), F.col("format_column").alias("column"),
            F.col("format_value").alias("value"), F.col("format_code").alias("code"),
        )
        stage2 = lines.where((F.col("format_errors") == 0) & F.col("ct_code").isNotNull()).select(
            "feed_file", "line_no", F.lit(2).alias("stage"), F.lit(CT_FIELD).alias("column"),
            F.col("ct_raw").alias("value"), F.col("ct_code").alias("code"),
        )
        missing = self.layouts.where(~F.col("header_ok")).select(
            "feed_file", F.lit(1).cast("bigint").alias("line_no"), F.lit(1).alias("stage"),
            F.col("missing_column").alias("column"), F.lit(None).cast("string").alias("value"),
            F.lit("missing_column").alias("code"),
        )
        return reduce(DataFrame.unionByName, [stage1, stage2, missing]).select(
            "feed_file", "line_no", F.col("stage").cast("int"), "column", "value", "code"
        )

    def ct_values(self) -> DataFrame:
        lines = self.classified.where("header_ok").where(
            F.col("format_code").isNull() | (F.col("format_code") != "bad_field_count")
        )
        valid = F.col("ct_code").isNull()
        ct = [F.when(valid, ct_value(F.col("ct_raw"), key)).alias(out) for key, out in CT_KEYS]
        return lines.select("feed_file", "line_no", *ct, "ct_code")

    def file_status(self) -> DataFrame:
        sizes = self.report().groupBy("feed_file").agg(F.count(F.lit(1)).alias("_rows"))
        return self.verdicts.join(sizes, "feed_file", "left").select(
            "feed_file", "header_ok", "data_lines", "format_errors", "ct_errors", "accepted",
            F.when(F.col("accepted"), F.coalesce("_rows", F.lit(0))).otherwise(0).cast("bigint").alias("report_rows"),
        )

    def report_csv_lines(self, ordered: DataFrame | None = None) -> DataFrame:
        """``(feed_file, line_no, text)``: the CSV text of each accepted file's report, header first.

        ``ordered`` is the ordered report, if already computed or stored.
        """
        ordered = self.report_ordered() if ordered is None else ordered
        fields = []
        for c in REPORT_COLUMNS:
            v = F.col(c)
            if c in _DATE_OUTPUTS:
                v = F.date_format(v, "yyyy-MM-dd")
            elif c in {out for _, out in CT_KEYS}:
                v = v.cast("string")
            fields.append(csv_field(v))
        body = ordered.select("feed_file", (F.col("position") + 1).alias("line_no"), F.concat_ws(",", *fields).alias("text"))
        header = self.verdicts.where("accepted").select(
            "feed_file", F.lit(1).cast("bigint").alias("line_no"), F.lit(",".join(REPORT_COLUMNS)).alias("text")
        )
        return header.unionByName(body)


def write_report_csv(csv_lines: DataFrame, out_dir: str) -> None:
    """Write one CSV file per accepted feed file under ``out_dir/feed_file=NAME/``, CRLF line ends.

    All lines of one report go to one task, since a single file has a single
    writer.  Range partitioning on the file name keeps that true even though
    the header lines and the body lines come from two unioned inputs.
    """
    (
        csv_lines.repartitionByRange(F.col("feed_file"))
        .sortWithinPartitions("feed_file", "line_no")
        .select("feed_file", "text")
        .write.mode("overwrite")
        .partitionBy("feed_file")
        .option("lineSep", "\r\n")
        .text(out_dir)
    )


def run_lab_report(lines: DataFrame, out_dir: str) -> DataFrame:
    """The whole job: gate every file and write its outputs under ``out_dir``.

    * ``report/``: the ordered report of accepted files (Parquet);
    * ``reports/feed_file=NAME/``: one CSV per accepted file, made from that table;
    * ``errors/``: the gated errors of rejected files (Parquet).

    Nothing is written for a rejected file except its errors.  The raw lines
    are parsed once.  Returns the report rows read back from ``report/``.
    """
    spark = lines.sparkSession
    feed = LabFeed(lines)
    feed.report_ordered().write.mode("overwrite").parquet(f"{out_dir}/report")
    ordered = spark.read.parquet(f"{out_dir}/report")
    write_report_csv(feed.report_csv_lines(ordered), f"{out_dir}/reports")
    feed.gated_errors().write.mode("overwrite").parquet(f"{out_dir}/errors")
    return spark.read.parquet(f"{out_dir}/report").select("feed_file", *REPORT_COLUMNS)


# ---------------------------------------------------------------- queries


def _feed(spark: SparkSession, data_dir: str) -> LabFeed:
    return LabFeed(read_table(spark, data_dir, "lab_lines"))


def lab_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed job (CSV reports and error list written to a fresh folder); return the report rows."""
    lines = read_table(spark, data_dir, "lab_lines")
    return run_lab_report(lines, run_folder(spark, "lab"))


def lab_report_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feed(spark, data_dir).gated_errors()


def lab_report_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feed(spark, data_dir).report_ordered()


def lab_row_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feed(spark, data_dir).row_errors()


def lab_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feed(spark, data_dir).file_status()


def ct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feed(spark, data_dir).ct_values()


def read_report_csv(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(feed_file, line_no, text)`` read back from written reports, line ends removed."""
    written = spark.read.schema("value string, feed_file string").option("lineSep", "\n").text(out_dir)
    scan = scan_with_ids(written, "feed_file", F.col("feed_file"))
    numbered = number_scanned_lines(scan)
    return numbered.select("feed_file", "line_no", F.regexp_replace("line", "\r$", "").alias("text"))


def lab_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each accepted file's report as CSV, then return the written text line by line."""
    out = f"{run_folder(spark, 'lab-csv')}/reports"
    write_report_csv(_feed(spark, data_dir).report_csv_lines(), out)
    return read_report_csv(spark, out)


def results_all(feed: LabFeed) -> DataFrame:
    """Accepted results across files, re-sent rows once, with how many files hold each."""
    return feed.report().groupBy(*REPORT_COLUMNS).agg(
        F.count(F.lit(1)).alias("n_files"), F.min("feed_file").alias("first_file")
    )


def lab_results_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return results_all(_feed(spark, data_dir))


def lab_tests_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted results per collection day, state and test type, with Ct readings per pathogen."""
    r = results_all(_feed(spark, data_dir))
    return r.groupBy("collection_date", "state", "testType").agg(
        F.count(F.lit(1)).alias("tests"),
        F.count("covid19").alias("covid19_readings"),
        F.count("rsv").alias("rsv_readings"),
        F.count("influenzaAB").alias("flu_readings"),
    )


def lab_turnaround(spark: SparkSession, data_dir: str, late_days: int = 14) -> DataFrame:
    """Collection-to-test days per test type, and collections long before their first file's date."""
    r = results_all(_feed(spark, data_dir))
    days = F.datediff("testDate", "collection_date")
    file_date = F.try_to_date(F.regexp_extract("first_file", r"labfeed_([0-9]{8})_", 1), "yyyyMMdd")
    return r.groupBy("testType").agg(
        F.count(F.lit(1)).alias("results"),
        F.min(days).cast("int").alias("min_days"),
        F.max(days).cast("int").alias("max_days"),
        F.avg(days).cast("double").alias("mean_days"),
        F.count_if(F.datediff(file_date, F.col("collection_date")) > late_days).alias("late_collections"),
    )


def shared_case_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case numbers used for more than one person (first name, surname, birth date)."""
    r = results_all(_feed(spark, data_dir))
    return (
        r.groupBy("case_number")
        .agg(
            F.count_distinct(F.struct("first", "surname", "dob")).alias("n_people"),
            F.count(F.lit(1)).alias("n_results"),
        )
        .where(F.col("n_people") >= 2)
    )


# Relative accuracy of the quantile sketch: rank error about 1/10,000.
QUANTILE_ACCURACY = 10_000


def ct_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile Ct per pathogen over accepted results."""
    r = results_all(_feed(spark, data_dir))
    stack = ", ".join(f"'{out}', {out}" for _, out in CT_KEYS)
    long = r.selectExpr(f"stack({len(CT_KEYS)}, {stack}) as (pathogen, value)")
    agg = long.groupBy("pathogen").agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    names = spark.createDataFrame([(out,) for _, out in CT_KEYS], "pathogen string")
    return names.join(agg, "pathogen", "left").select(
        "pathogen",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
    )


def error_summary(feed: LabFeed) -> DataFrame:
    """Per file, verdict kind and code: faulty lines, first and last line, and the first offending value.

    Ungated: format and Ct verdicts of every line are both counted, so a
    rejected file's hidden Ct errors show up next to its format errors.
    """
    lines = feed.classified.where("header_ok")
    fmt = lines.where(F.col("format_code").isNotNull()).select(
        "feed_file", F.lit("format").alias("kind"), F.col("format_code").alias("code"), "line_no",
        F.col("format_column").alias("column"), F.col("format_value").alias("value"),
    )
    ct = lines.where(F.col("ct_code").isNotNull()).select(
        "feed_file", F.lit("ct").alias("kind"), F.col("ct_code").alias("code"), "line_no",
        F.lit(CT_FIELD).alias("column"), F.col("ct_raw").alias("value"),
    )
    missing = feed.layouts.where(~F.col("header_ok")).select(
        "feed_file", F.lit("format").alias("kind"), F.lit("missing_column").alias("code"),
        F.lit(1).cast("bigint").alias("line_no"), F.col("missing_column").alias("column"),
        F.lit(None).cast("string").alias("value"),
    )
    first = F.min_by(F.struct("column", "value"), "line_no")
    return (
        reduce(DataFrame.unionByName, [fmt, ct, missing])
        .groupBy("feed_file", "kind", "code")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            first.alias("_first"),
        )
        .select("feed_file", "kind", "code", "lines", "first_line_no", "last_line_no",
                F.col("_first.column").alias("first_column"), F.col("_first.value").alias("first_value"))
    )


def lab_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_summary(_feed(spark, data_dir))
