"""Column expressions for raw lab-feed text: line repair, dates, Ct readings, CSV fields.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the row path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 21 columns every feed file must name in its header, in their standard order.
REQUIRED_COLUMNS = [
    "Case #", "First", "Surname", "DOB", "Gender", "Mobile", "Street", "Suburb", "Postcode", "State",
    "Collection date", "Test date", "Test type", "Specimen type", "Country_of_Birth", "Date_Of_Arrival",
    "CountryOfDeparture", "Ct Values", "Covid-19", "RSV", "Influenza A/B",
]

# Feed column -> report column for the 14 columns copied to the report, in report order.
REPORT_TEXT_COLUMNS = [
    ("Case #", "case_number"), ("First", "first"), ("Surname", "surname"), ("DOB", "dob"),
    ("Gender", "gender"), ("Mobile", "mobile"), ("Street", "street"), ("Suburb", "suburb"),
    ("Postcode", "postcode"), ("State", "state"), ("Collection date", "collection_date"),
    ("Test date", "testDate"), ("Test type", "testType"), ("Specimen type", "specimen_type"),
]

# Date columns of the feed, in the order their errors are reported.
DATE_COLUMNS = ["DOB", "Collection date", "Test date"]

# Ct keys of the packed field and the report column each one fills.
CT_KEYS = [("COVID-19", "covid19"), ("RSV", "rsv"), ("Flu A", "influenzaAB")]

CT_FIELD = "Ct Values"

# Result flags of the feed and the pathogen each one judges, named as in the report.
FLAG_COLUMNS = [("Covid-19", "covid19"), ("RSV", "rsv"), ("Influenza A/B", "influenzaAB")]

# One Ct entry: a known key, a colon, optional white space, then N/A or digits.
CT_ITEM = r"(?:COVID-19|RSV|Flu A):\s*(?:N/A|[0-9]+)"
# A whole Ct field: empty, or entries separated by ';' with optional white space after it.
CT_GRAMMAR = rf"^(?:{CT_ITEM}(?:;\s*{CT_ITEM})*)?\z"

# Leading quotes, and trailing quotes and carriage returns, of a wrapped line.
WRAPPING = r'^"+|["\r]+\z'

DMY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def unwrap_line(line: Column) -> Column:
    """Remove all leading quotes and all trailing quotes and CRs of a line."""
    return F.regexp_replace(line, WRAPPING, "")


def dmy_date(text: Column) -> Column:
    """A day/month/four-digit-year date, padding optional, spaces around allowed; null if not a real date."""
    t = F.trim(text)
    return F.when(t.rlike(DMY_SHAPE), F.try_to_date(t, "d/M/yyyy"))


def ct_value(field: Column, key: str) -> Column:
    """The reading for ``key`` in a valid Ct field: its integer, or null for N/A or an absent key."""
    raw = F.regexp_extract(field, rf"(?:^|;)\s*{key}:\s*(N/A|[0-9]+)", 1)
    return F.when((raw != "") & (raw != "N/A"), raw.try_cast("bigint"))


def ct_verdict(field: Column) -> Column:
    """Null for a valid Ct field, else ``ct_syntax``, ``ct_duplicate_key`` or ``ct_overflow``."""
    repeated = reduce(lambda a, b: a | b, [F.regexp_count(field, F.lit(f"{k}:")) > 1 for k, _ in CT_KEYS])
    overflow = reduce(
        lambda a, b: a | b,
        [
            F.regexp_extract(field, rf"(?:^|;)\s*{k}:\s*([0-9]+)", 1).rlike("^[0-9]+$")
            & ct_value(field, k).isNull()
            for k, _ in CT_KEYS
        ],
    )
    return (
        F.when(~field.rlike(CT_GRAMMAR), F.lit("ct_syntax"))
        .when(repeated, F.lit("ct_duplicate_key"))
        .when(overflow, F.lit("ct_overflow"))
    )


def csv_field(value: Column) -> Column:
    """Render one value as a CSV field: null and empty as nothing, quoted when it holds , " CR or LF."""
    s = F.coalesce(value, F.lit(""))
    return F.when(s.rlike('[,"\r\n]'), F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(s)
