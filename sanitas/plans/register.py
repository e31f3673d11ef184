"""Immunisation register: typed loads, merges of daily extracts, analytics and audits.

The register arrives as four daily extracts: person and vaccine dimensions,
vaccination episode and vaccination status facts.  Each extract row carries
the ``extract_date`` it came in.  The jobs here

* load the extracts with declared types into Parquet, facts partitioned by
  their date (``register_load``), and profile what was written;
* keep the *current* version of every keyed row (newest extract wins), either
  all at once or extract by extract (``episode_upsert`` and friends);
* replace only the date partitions a daily extract touches (``daily_delta_load``);
* report on the current tables, reducing facts before looking up dimensions;
* audit keys, references and required values from one constraint list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sanitas.operators.components import connected_components, star_links
from sanitas.operators.constraints import Constraint, run_constraints
from sanitas.operators.profile import approx_distinct, approx_distinct_profile_frame, column_summary
from sanitas.operators.ranking import top_with_ties
from sanitas.operators.sequence import previous_in_group
from sanitas.operators.versions import latest_versions
from sanitas.session import read_if_present, run_folder
from sanitas.sources.parquet import (
    overwrite_dynamic_partitions,
    overwrite_partitioned,
    overwrite_table,
    read_loaded,
    write_tasks,
)
from sanitas.sources.tables import read_table
from sanitas.sources.typed import TypeCheckError, type_violations, typed_select
from sanitas.specs import ForeignKey, TableSpec

# The four register tables: declared columns, keys and the load layout.
PERSON = TableSpec(
    "person",
    (("person_id", "bigint"), ("first_name", "string"), ("last_name", "string"), ("dob", "date"),
     ("gender", "string"), ("postcode", "string"), ("phone", "string"), ("email", "string"),
     ("extract_date", "date")),
    source="air_person", output="person", primary_key=("person_id",), required=("dob",),
)
VACCINE = TableSpec(
    "vaccine",
    (("vaccine_id", "bigint"), ("vaccine_name", "string"), ("manufacturer", "string")),
    source="air_vaccine", output="vaccine", primary_key=("vaccine_id",),
)
EPISODE = TableSpec(
    "episode",
    (("vaccination_id", "bigint"), ("person_id", "bigint"), ("vaccine_id", "bigint"),
     ("vaccination_date", "date"), ("site", "string"), ("provider", "string"), ("lot_number", "string"),
     ("extract_date", "date")),
    source="air_episode", output="episode", primary_key=("vaccination_id",), required=("vaccination_date",),
    foreign_keys=(ForeignKey(("person_id",), "person", ("person_id",)),
                  ForeignKey(("vaccine_id",), "vaccine", ("vaccine_id",))),
    partition_column="vaccination_date",
)
STATUS = TableSpec(
    "status",
    (("status_id", "bigint"), ("vaccination_id", "bigint"), ("vaccine_status", "string"),
     ("date_given", "date"), ("extract_date", "date")),
    source="air_status", output="status", primary_key=("status_id",), required=("date_given", "vaccine_status"),
    foreign_keys=(ForeignKey(("vaccination_id",), "episode", ("vaccination_id",)),),
    partition_column="date_given",
)
SPECS = {s.name: s for s in (PERSON, VACCINE, EPISODE, STATUS)}


def read_extracts(spark: SparkSession, data_dir: str, names=None) -> dict[str, DataFrame]:
    """The extracts as supplied, keyed by register table name."""
    names = names or list(SPECS)
    return {n: read_table(spark, data_dir, SPECS[n].source) for n in names}


# ---------------------------------------------------------------- loading


def load_register(spark: SparkSession, extracts: dict[str, DataFrame], output_dir: str) -> DataFrame:
    """Load extracts with declared types; return ``(table_name, rows_written, partitions)``.

    All extracts are bound by name and checked first, in one aggregate pass
    each that also counts rows and date partitions; a missing column or a
    value that does not fit its declared type raises before anything is
    written.  Dimensions are overwritten whole; facts are overwritten with one
    directory per date.
    """
    typed, stats = {}, []
    for name, df in extracts.items():
        spec = SPECS[name]
        typed_df = typed_select(df, spec)
        part = spec.partition_column
        aggs = [F.count(F.lit(1)).alias("rows"), type_violations(df, spec).alias("bad")]
        if part:
            # A null date is a partition of its own.
            date = F.col(part).try_cast(spec.type_of(part))
            null_part = F.coalesce(F.max(date.isNull().cast("int")), F.lit(0))
            aggs.append((F.count_distinct(date) + null_part).alias("parts"))
        row = df.agg(*aggs).first()
        if row["bad"]:
            raise TypeCheckError(f"{name}: {row['bad']} values do not fit their declared types")
        typed[name] = typed_df
        stats.append((name, row["rows"], row["parts"] if part else None))
    rows = {name: n for name, n, _ in stats}
    for name, df in typed.items():
        spec = SPECS[name]
        path = f"{output_dir}/{spec.output}"
        if spec.partition_column:
            tasks = write_tasks(spark, rows[name])
            overwrite_partitioned(df, path, spec.partition_column, [spec.primary_key[0]], tasks)
        else:
            overwrite_table(df, path)
    return spark.createDataFrame(stats, "table_name string, rows_written bigint, partitions bigint")


def loaded_register(spark: SparkSession, data_dir: str, names=None) -> str:
    """Load ``data_dir``, or only the tables in ``names``, into a fresh folder; return the folder."""
    out = run_folder(spark, "register")
    load_register(spark, read_extracts(spark, data_dir, names), out)
    return out


def read_register_table(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    return read_loaded(spark, f"{output_dir}/{SPECS[name].output}", SPECS[name])


def register_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four extracts into a fresh folder and report what was written."""
    return load_register(spark, read_extracts(spark, data_dir), run_folder(spark, "register"))


def _summary(spark: SparkSession, data_dir: str, include_dates: bool) -> DataFrame:
    out = loaded_register(spark, data_dir)
    parts = [
        column_summary(read_register_table(spark, out, name), include_dates).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in SPECS
    ]
    return reduce(DataFrame.unionByName, parts)


def register_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min and max per non-date column of the loaded tables, read back from storage."""
    return _summary(spark, data_dir, include_dates=False)


def register_summary_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``register_summary``, date columns included with ISO text extremes."""
    return _summary(spark, data_dir, include_dates=True)


def scan_date_range(spark: SparkSession, output_dir: str, start, end) -> DataFrame:
    """Loaded episodes with ``start <= vaccination_date <= end``; only those partitions are read."""
    df = read_register_table(spark, output_dir, "episode")
    return df.where(F.col("vaccination_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def date_range_scan(spark: SparkSession, data_dir: str, start: str = "2021-03-01", end: str = "2021-03-31") -> DataFrame:
    return scan_date_range(spark, loaded_register(spark, data_dir, ["episode"]), start, end)


# ---------------------------------------------------------------- current tables


def current(extract: DataFrame, name: str) -> DataFrame:
    return latest_versions(typed_select(extract, SPECS[name]), SPECS[name].primary_key[0])


def current_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per vaccination episode, newest extract winning."""
    return current(read_table(spark, data_dir, EPISODE.source), "episode")


def current_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per vaccination status, newest extract winning."""
    return current(read_table(spark, data_dir, STATUS.source), "status")


def current_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current person dimension, newest extract winning per person."""
    return current(read_table(spark, data_dir, PERSON.source), "person")


def merged_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Merge all extracts into a new stored table and read it back."""
    table = VersionedTable(spark, run_folder(spark, spec.output), spec)
    table.run(read_table(spark, data_dir, spec.source))
    return table.table()


def episode_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored episode table after merging every extract."""
    return merged_table(spark, data_dir, EPISODE)


def status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored status table after merging every extract."""
    return merged_table(spark, data_dir, STATUS)


def person_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored person dimension after merging every extract."""
    return merged_table(spark, data_dir, PERSON)


def episodes_as_of(spark: SparkSession, data_dir: str, as_of: str = "2022-06-30") -> DataFrame:
    """The current episode table as it stood after the extract of ``as_of``."""
    df = read_table(spark, data_dir, EPISODE.source).where(F.col("extract_date") <= F.lit(as_of).cast("date"))
    return current(df, "episode")


def delta_load_result(episodes: DataFrame) -> DataFrame:
    """Episode rows left after applying every extract in date order with partition replacement.

    Each date partition ends up holding exactly the rows of the latest extract
    that touched it; a null date is a partition of its own.
    """
    owner = (
        episodes.groupBy(F.col("vaccination_date").alias("_date")).agg(F.max("extract_date").alias("_owner"))
    )
    joined = episodes.join(
        owner,
        F.col("vaccination_date").eqNullSafe(F.col("_date")) & (F.col("extract_date") == F.col("_owner")),
        "inner",
    )
    return joined.select(*EPISODE.column_names)


def daily_delta_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored episode table after loading every extract, each replacing only the dates it touches."""
    loader = DeltaLoader(spark, run_folder(spark, "episode-deltas"))
    loader.run(read_table(spark, data_dir, EPISODE.source))
    return loader.table()


def checked(extract: DataFrame, spec: TableSpec) -> DataFrame:
    """``extract`` with its declared types; raises if a value does not fit them."""
    bad = extract.agg(type_violations(extract, spec)).first()[0]
    if bad:
        raise TypeCheckError(f"{spec.name}: {bad} values do not fit their declared types")
    return typed_select(extract, spec)


class DeltaLoader:
    """Loads daily episode extracts into a date-partitioned table.

    An extract replaces exactly the ``vaccination_date`` partitions it has
    rows for.  Extracts that wait together are loaded in one write: each date
    keeps the rows of the last of them that touches it, which is what loading
    them one after the other leaves.  The ``_loaded`` table beside the data
    records which dates each extract had rows for.  A rerun therefore resumes at
    the first extract not yet loaded, a load that was stopped halfway is simply
    repeated, and an extract that is delivered late replaces no date that a
    newer one has filled.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark = spark
        self.table_dir = table_dir.rstrip("/")
        self.data_dir = f"{self.table_dir}/data"
        self.log_dir = f"{self.table_dir}/_loaded"

    def loaded_dates(self) -> set:
        return {r[0] for r in self._log().select("extract_date").distinct().collect()}

    def _log(self) -> DataFrame:
        return read_if_present(self.spark, self.log_dir, "extract_date date, vaccination_date date")

    def load(self, extracts: DataFrame) -> None:
        """Load extracts that wait together."""
        rows = delta_load_result(checked(extracts, EPISODE))
        owners = self._log().groupBy(F.col("vaccination_date").alias("_date")).agg(F.max("extract_date").alias("_owner"))
        newer = F.col("vaccination_date").eqNullSafe(F.col("_date")) & (F.col("_owner") > F.col("extract_date"))
        rows = rows.join(owners, newer, "left_anti")
        overwrite_dynamic_partitions(rows, self.data_dir, EPISODE.partition_column, ["vaccination_id"])
        touched = extracts.select("extract_date", "vaccination_date").distinct()
        touched.coalesce(1).write.mode("append").parquet(self.log_dir)

    def run(self, episodes: DataFrame) -> None:
        """Load every extract of ``episodes`` that is not loaded yet."""
        done = self.loaded_dates()
        waiting = episodes.where(~F.col("extract_date").isin(*done)) if done else episodes
        if not waiting.isEmpty():
            self.load(waiting)

    def table(self) -> DataFrame:
        return read_if_present(self.spark, self.data_dir, EPISODE.ddl).select(*EPISODE.column_names)


class VersionedTable:
    """A current-version table maintained by merging daily extracts.

    Merging is log-structured, so a merge costs the size of the new extracts,
    not of the whole table:

    * ``merge`` writes the extracts to ``log/seq=N`` and then records their
      dates under that number in ``_merged``.  A merge that stopped before it
      was recorded is written again under the same number;
    * ``table`` reduces the newest base snapshot together with the merges
      after it, so an older extract merged late is still included;
    * ``compact`` writes that reduction as a new base ``base/v=N`` and records
      the last merge it covers, so reads stay short.

    The newest version of each key does not depend on the order of merges and
    compactions, and merging an extract again changes nothing.
    """

    def __init__(self, spark: SparkSession, table_dir: str, spec: TableSpec, compact_every: int = 30):
        self.spark = spark
        self.dir = table_dir.rstrip("/")
        self.spec = spec
        self.key = spec.primary_key[0]
        self.compact_every = compact_every

    def _merges(self) -> list:
        log = read_if_present(self.spark, f"{self.dir}/_merged", "seq bigint, extract_date date")
        return sorted((r.seq, r.extract_date) for r in log.collect())

    def merged_dates(self) -> set:
        return {d for _, d in self._merges()}

    def _base(self) -> tuple[int, int]:
        bases = read_if_present(self.spark, f"{self.dir}/_bases", "version int, seq bigint").collect()
        return max(((r.version, r.seq) for r in bases), default=(0, 0))

    def table(self) -> DataFrame:
        version, covered = self._base()
        paths = [f"{self.dir}/base/v={version}"] if version else []
        paths += [f"{self.dir}/log/seq={seq}" for seq in sorted({seq for seq, _ in self._merges()}) if seq > covered]
        if not paths:
            return self.spark.createDataFrame([], self.spec.ddl)
        rows = self.spark.read.schema(self.spec.ddl).parquet(*paths)
        return latest_versions(rows.select(*self.spec.column_names), self.key)

    def merge(self, extracts: DataFrame, *dates) -> None:
        """Merge the rows of ``extracts`` that came on ``dates``."""
        rows = checked(extracts.where(F.col("extract_date").isin(*dates)), self.spec)
        merges = self._merges()
        seq = merges[-1][0] + 1 if merges else 1
        rows.write.mode("overwrite").parquet(f"{self.dir}/log/seq={seq}")
        record = self.spark.createDataFrame([(seq, d) for d in dates], "seq bigint, extract_date date")
        record.coalesce(1).write.mode("append").parquet(f"{self.dir}/_merged")

    def compact(self) -> None:
        merges = self._merges()
        version, covered = self._base()
        if not merges or merges[-1][0] <= covered:
            return
        self.table().write.mode("overwrite").parquet(f"{self.dir}/base/v={version + 1}")
        self.spark.createDataFrame([(version + 1, merges[-1][0])], "version int, seq bigint").write.mode(
            "append"
        ).parquet(f"{self.dir}/_bases")

    def run(self, extracts: DataFrame) -> None:
        """Merge every extract not merged yet in one write; compact after ``compact_every`` merges."""
        done = self.merged_dates()
        dates = sorted(r[0] for r in extracts.select("extract_date").distinct().collect() if r[0] not in done)
        if dates:
            self.merge(extracts, *dates)
        merges = self._merges()
        if merges and merges[-1][0] - self._base()[1] >= self.compact_every:
            self.compact()


# ---------------------------------------------------------------- reports


def _vaccines(spark, data_dir) -> DataFrame:
    return typed_select(read_table(spark, data_dir, VACCINE.source), VACCINE)


def late_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person and vaccine among current episodes: counts and date range, then person and vaccine details."""
    episodes = current_episodes(spark, data_dir)
    reduced = episodes.groupBy("person_id", "vaccine_id").agg(
        F.count(F.lit(1)).alias("n_episodes"),
        F.min("vaccination_date").alias("first_date"),
        F.max("vaccination_date").alias("last_date"),
    )
    people = current_people(spark, data_dir).select("person_id", "first_name", "last_name", "dob")
    vaccines = _vaccines(spark, data_dir).select("vaccine_id", "vaccine_name", "manufacturer")
    return reduced.join(people, "person_id", "left").join(vaccines, "vaccine_id", "left").select(
        "person_id", "vaccine_id", "n_episodes", "first_date", "last_date",
        "first_name", "last_name", "dob", "vaccine_name", "manufacturer",
    )


def daily_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current episodes per day and vaccine, with distinct people and the vaccine name."""
    episodes = current_episodes(spark, data_dir).where(F.col("vaccination_date").isNotNull())
    daily = episodes.groupBy("vaccination_date", "vaccine_id").agg(
        F.count(F.lit(1)).alias("episodes"), F.count_distinct("person_id").alias("people")
    )
    names = _vaccines(spark, data_dir).select("vaccine_id", "vaccine_name")
    return daily.join(names, "vaccine_id", "left").select(
        "vaccination_date", "vaccine_id", "vaccine_name", "episodes", "people"
    )


def coverage_by_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct people and episodes per postcode and vaccine name.

    Episodes are first reduced to one row per (person, vaccine), so the
    placeholder person's many episodes reach the person join as a few rows.
    """
    per_person = current_episodes(spark, data_dir).groupBy("person_id", "vaccine_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    postcodes = current_people(spark, data_dir).select("person_id", "postcode")
    names = _vaccines(spark, data_dir).select("vaccine_id", "vaccine_name")
    j = per_person.join(postcodes, "person_id", "left").join(names, "vaccine_id", "left")
    return j.groupBy("postcode", "vaccine_name").agg(
        F.count_distinct("person_id").alias("people"), F.sum("n").cast("bigint").alias("episodes")
    )


def vaccinations_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and age group of the schedule: current episodes, distinct people and the daily average.

    Episodes are counted per person and day before people are looked up, so
    one person with very many episodes reaches the join as few rows.  Ages are
    completed years; without a usable date of birth the group is ``unknown``.
    """
    given, dob = F.col("vaccination_date"), F.col("dob")
    daily = current_episodes(spark, data_dir).where(given.isNotNull()).groupBy("person_id", "vaccination_date").agg(
        F.count(F.lit(1)).alias("n")
    )
    before_birthday = F.struct(F.month(given), F.dayofmonth(given)) < F.struct(F.month(dob), F.dayofmonth(dob))
    age = F.year(given) - F.year(dob) - before_birthday.cast("int")
    group = F.when(dob.isNull() | (dob > given), "unknown").when(age < 1, "0")
    for oldest, name in ((3, "1-3"), (11, "4-11"), (13, "12-13"), (16, "14-16"), (64, "17-64")):
        group = group.when(age <= oldest, name)
    people = current_people(spark, data_dir).select("person_id", "dob")
    return (
        daily.join(people, "person_id", "left")
        .groupBy(F.year(given).alias("year"), group.otherwise("65+").alias("age_group"))
        .agg(F.sum("n").alias("episodes"), F.count_distinct("person_id").alias("people"))
        .withColumn("daily_average", F.col("episodes") / 365)
    )


def vaccine_schedule_gaps(spark: SparkSession, data_dir: str, as_of: str = "2023-12-31") -> DataFrame:
    """Per person and multi-dose vaccine: doses given until ``as_of``, the next one due and whether it is overdue."""
    schedule = read_table(spark, data_dir, "air_schedule")
    day = F.lit(as_of).cast("date")
    doses = (
        current_episodes(spark, data_dir)
        .where(F.col("vaccination_date") <= day)
        .groupBy("person_id", "vaccine_id")
        .agg(F.count(F.lit(1)).alias("doses"), F.max("vaccination_date").alias("last_date"))
        .join(schedule.select("vaccine_id").distinct(), "vaccine_id", "left_semi")
        .withColumn("dose_number", F.col("doses") + 1)
    )
    due = F.date_add("last_date", F.col("due_days").cast("int"))
    steps = schedule.select("vaccine_id", "dose_number", "due_days", F.col("dose_number").alias("next_dose"))
    return doses.join(steps, ["vaccine_id", "dose_number"], "left").select(
        "person_id", "vaccine_id", "doses", "last_date", "next_dose", due.alias("due_date"),
        F.coalesce(due < day, F.lit(False)).alias("overdue"),
    )


def person_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period in which a person's details stayed the same, with its first day and the day after its last.

    Rows are reduced to one version per person and extract first, so a
    person's window holds at most as many rows as there are extracts.
    """
    people = typed_select(read_table(spark, data_dir, PERSON.source), PERSON)
    details = [c for c in PERSON.column_names if c not in ("person_id", "extract_date")]
    versions = people.groupBy("person_id", "extract_date").agg(F.max(F.struct(*details)).alias("details"))
    in_order = Window.partitionBy("person_id").orderBy("extract_date")
    opened = versions.withColumn("before", F.lag("details").over(in_order)).where(
        ~F.col("details").eqNullSafe(F.col("before"))
    )
    return opened.select(
        "person_id", "details.*", F.col("extract_date").alias("valid_from"),
        F.lead("extract_date").over(in_order).alias("valid_to"),
    )


def busiest_sites(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k sites with the most current episodes, ties kept."""
    episodes = current_episodes(spark, data_dir).where(F.col("site").isNotNull())
    sites = episodes.groupBy("site").agg(
        F.count(F.lit(1)).alias("episodes"), F.count_distinct("person_id").alias("people")
    )
    return top_with_ties(sites.where("site is not null"), [], [F.desc("episodes")], k).select("site", "episodes", "people", "rank")


def lot_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lot and vaccine: episodes, people, sites and first and last use."""
    episodes = current_episodes(spark, data_dir).where(F.col("lot_number").isNotNull())
    lots = episodes.groupBy("lot_number", "vaccine_id").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count_distinct("person_id").alias("people"),
        F.count_distinct("site").alias("sites"),
        F.min("vaccination_date").alias("first_date"),
        F.max("vaccination_date").alias("last_date"),
    )
    names = _vaccines(spark, data_dir).select("vaccine_id", "vaccine_name")
    return lots.join(names, "vaccine_id", "left").select(
        "lot_number", "vaccine_id", "vaccine_name", "episodes", "people", "sites", "first_date", "last_date"
    )


def dose_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the previous dose of the same vaccine for the same person."""
    episodes = current_episodes(spark, data_dir).where(F.col("vaccination_date").isNotNull()).select(
        "vaccination_id", "person_id", "vaccine_id", "vaccination_date"
    )
    with_prev = previous_in_group(
        episodes,
        ["person_id", "vaccine_id"],
        ["vaccination_date", "vaccination_id"],
        ["vaccination_id", "vaccination_date"],
    )
    return with_prev.where(F.col("previous_vaccination_id").isNotNull()).select(
        "vaccination_id", "person_id", "vaccine_id", "vaccination_date",
        F.col("previous_vaccination_id").alias("previous_id"),
        F.datediff("vaccination_date", "previous_vaccination_date").alias("days_since"),
    )


def status_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current statuses whose date given differs from their current episode's date."""
    statuses = current_statuses(spark, data_dir).select("status_id", "vaccination_id", "date_given")
    episodes = current_episodes(spark, data_dir).select("vaccination_id", "vaccination_date")
    j = statuses.join(episodes, "vaccination_id")
    return j.where(
        F.col("date_given").isNotNull()
        & F.col("vaccination_date").isNotNull()
        & (F.col("date_given") != F.col("vaccination_date"))
    ).select(
        "status_id", "vaccination_id", "vaccination_date", "date_given",
        F.datediff("date_given", "vaccination_date").alias("days_apart"),
    )


def orphan_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current episodes naming a person or vaccine missing from the dimensions.

    Missing person ids are found on the distinct ids first; only that set is
    joined back, so the placeholder person's many episodes are never shuffled
    against the person table.
    """
    episodes = current_episodes(spark, data_dir)
    people = read_table(spark, data_dir, PERSON.source).select("person_id").distinct()
    missing_people = (
        episodes.select("person_id").distinct().join(people, "person_id", "left_anti")
        .select("person_id", F.lit(True).alias("missing_person"))
    )
    vaccines = _vaccines(spark, data_dir).select("vaccine_id", F.lit(False).alias("missing_vaccine"))
    j = episodes.join(missing_people, "person_id", "left").join(vaccines, "vaccine_id", "left")
    out = j.select(
        "vaccination_id", "person_id", "vaccine_id",
        F.coalesce("missing_person", F.lit(False)).alias("missing_person"),
        F.coalesce("missing_vaccine", F.lit(True)).alias("missing_vaccine"),
    )
    return out.where(F.col("missing_person") | F.col("missing_vaccine"))


def orphan_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status rows, as supplied, whose vaccination matches no episode of any extract."""
    statuses = typed_select(read_table(spark, data_dir, STATUS.source), STATUS)
    episodes = read_table(spark, data_dir, EPISODE.source).select("vaccination_id").distinct()
    return statuses.join(episodes, "vaccination_id", "left_anti").select(*STATUS.column_names)


def episode_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract: rows, late rows, worst lag and the date partitions it touches or shares."""
    rows = read_table(spark, data_dir, EPISODE.source).where(F.col("vaccination_date").isNotNull())
    lag = F.datediff("extract_date", "vaccination_date")
    per_extract = rows.groupBy("extract_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > 2).alias("late_rows"),
        F.max(lag).alias("max_lag"),
    )
    touched = rows.select("extract_date", "vaccination_date").distinct()
    sharing = touched.groupBy("vaccination_date").agg(F.count(F.lit(1)).alias("_n"))
    parts = touched.join(sharing, "vaccination_date").groupBy("extract_date").agg(
        F.count(F.lit(1)).alias("partitions_touched"),
        F.count_if(F.col("_n") > 1).alias("partitions_shared"),
    )
    return per_extract.join(parts, "extract_date").select(
        "extract_date", "rows", "late_rows", F.col("max_lag").cast("int"), "partitions_touched", "partitions_shared"
    )


def person_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person ids linked through a shared phone or email, grouped transitively."""
    people = read_table(spark, data_dir, PERSON.source).select("person_id", "phone", "email")
    links = star_links(people, "person_id", ["phone", "email"])
    vertices = people.select(F.col("person_id").alias("id")).distinct()
    comps = connected_components(vertices, links)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(
        F.col("id").alias("person_id"), F.col("component").alias("group_id"), "group_size"
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-null values per column of every extract, exact when small."""
    return approx_distinct_profile_frame(spark, read_extracts(spark, data_dir))


# Sketch size for distinct people per month: 2^16 registers give about 0.4%
# relative error, so a 3% bound is over seven standard errors.
MONTHLY_LG_K = 16
MONTHLY_EXACT_BELOW = 700


def approx_monthly_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and vaccine: exact distinct episodes and estimated distinct people.

    Groups whose estimate is small are recounted exactly, so small counts are
    exact; the recount touches only rows of those groups.
    """
    rows = read_table(spark, data_dir, EPISODE.source).where(F.col("vaccination_date").isNotNull()).select(
        F.trunc("vaccination_date", "month").alias("month"), "vaccine_id", "vaccination_id", "person_id"
    )
    groups = ["month", "vaccine_id"]
    episodes = rows.select(*groups, "vaccination_id").distinct().groupBy(*groups).agg(
        F.count(F.lit(1)).alias("episodes")
    )
    sketch = rows.groupBy(*groups).agg(approx_distinct("person_id", MONTHLY_LG_K).alias("approx_people"))
    small = sketch.where(F.col("approx_people") < MONTHLY_EXACT_BELOW).select(*groups)
    exact = (
        rows.join(small, groups).select(*groups, "person_id").distinct()
        .groupBy(*groups).agg(F.count(F.lit(1)).alias("_exact"))
    )
    out = episodes.join(sketch, groups).join(exact, groups, "left")
    return out.select(
        *groups, "episodes", F.coalesce("_exact", "approx_people").cast("bigint").alias("approx_people")
    )


def audit_constraints() -> list[Constraint]:
    """Key, reference and required-value rules of the register, as one list."""
    out = []
    for spec in SPECS.values():
        k = spec.primary_key[0]
        out.append(Constraint("pk", spec.name, (k,), f"pk:{spec.name}.{k}"))
    for spec in SPECS.values():
        for fk in spec.foreign_keys:
            c, p = fk.columns[0], fk.parent_columns[0]
            out.append(Constraint("fk", spec.name, (c,), f"fk:{spec.name}.{c}->{fk.parent}.{p}", fk.parent, (p,)))
    for spec in SPECS.values():
        for c in spec.required:
            out.append(Constraint("nn", spec.name, (c,), f"nn:{spec.name}.{c}"))
    return out


def register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per register constraint over the extracts as supplied."""
    return run_constraints(read_extracts(spark, data_dir), audit_constraints())


def register_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys supplied more than once, with how many distinct versions and extracts they span."""
    parts = []
    for name, df in read_extracts(spark, data_dir).items():
        spec = SPECS[name]
        key = spec.primary_key[0]
        body = [c for c in spec.column_names if c not in (key, "extract_date")]
        has_extract = "extract_date" in spec.column_names
        agg = df.groupBy(key).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct(*body)).alias("n_versions"),
            (F.count_distinct("extract_date") if has_extract else F.lit(None)).cast("bigint").alias("n_extracts"),
        )
        parts.append(
            agg.where(F.col("n_rows") > 1).select(
                F.lit(name).alias("table_name"), F.col(key).alias("key_value"), "n_rows", "n_versions", "n_extracts"
            )
        )
    return reduce(DataFrame.unionByName, parts)



def extract_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dated extract table and extract date: rows, distinct keys, keys new in it and keys re-sent.

    A key is new in the extract where it first appears and re-sent in every
    later extract that carries it again.  Watching these per day shows late
    and repeated deliveries before they reach the current tables.
    """
    parts = []
    for name, df in read_extracts(spark, data_dir, ["person", "episode", "status"]).items():
        key = SPECS[name].primary_key[0]
        per_key = df.groupBy("extract_date", key).agg(F.count(F.lit(1)).alias("_rows"))
        first = per_key.groupBy(key).agg(F.min("extract_date").alias("_first"))
        j = per_key.join(first, key)
        parts.append(j.groupBy("extract_date").agg(
            F.sum("_rows").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("keys"),
            F.count_if(F.col("extract_date") == F.col("_first")).alias("new_keys"),
            F.count_if(F.col("extract_date") > F.col("_first")).alias("resent_keys"),
        ).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def status_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vaccination, how its statuses evolved across the extracts as supplied.

    ``first_status`` and ``last_status`` are the statuses of the earliest and
    latest rows, ordered by extract date, then status id, then status text
    (nulls first).  ``completed`` says whether any row reads "completed" once
    case and surrounding spaces are ignored; ``regressed`` whether an extract
    later than the first completed row still carries a different, non-null
    status.  One aggregate per vaccination, combined on the map side.
    """
    rows = read_table(spark, data_dir, STATUS.source)
    order = F.struct("extract_date", "status_id", "vaccine_status")
    done = F.lower(F.trim("vaccine_status")) == "completed"
    agg = rows.groupBy("vaccination_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("status_id").alias("n_statuses"),
        F.min(order).alias("_first"),
        F.max(order).alias("_last"),
        F.min(F.when(done, F.col("extract_date"))).alias("_first_done"),
        F.max(F.when(~done & F.col("vaccine_status").isNotNull(), F.col("extract_date"))).alias("_last_open"),
    )
    return agg.select(
        "vaccination_id", "n_rows", "n_statuses",
        F.col("_first.vaccine_status").alias("first_status"),
        F.col("_last.vaccine_status").alias("last_status"),
        F.col("_first_done").isNotNull().alias("completed"),
        F.coalesce(F.col("_last_open") > F.col("_first_done"), F.lit(False)).alias("regressed"),
    )
