import datetime as dt

import pytest
from pyspark.sql import functions as F

from sanitas.operators.components import connected_components, star_links
from sanitas.operators.sequence import previous_in_group
from sanitas.plans import lab, register, survey
from sanitas.plans.reference_sql import reference_sql
from sanitas.sources.typed import TypeCheckError
from tests.oracle import assert_same_rows, duckdb_rows

SQL_CHECKED = [
    "register_load",
    "register_summary",
    "register_summary_dates",
    "date_range_scan",
    "episode_upsert",
    "status_upsert",
    "person_upsert",
    "episodes_as_of",
    "daily_delta_load",
    "late_lookup_join",
    "daily_vaccinations",
    "coverage_by_postcode",
    "vaccinations_by_age",
    "vaccine_schedule_gaps",
    "person_history",
    "busiest_sites",
    "lot_usage",
    "dose_intervals",
    "status_date_mismatch",
    "orphan_episodes",
    "orphan_statuses",
    "episode_lateness",
    "register_audit",
    "register_key_conflicts",
    "extract_volumes",
    "status_lifecycle",
]


def test_odd_tables(spark, data_root):
    odd = f"{data_root}/odd"
    for name in ["episode_upsert", "daily_delta_load", "register_audit", "register_key_conflicts", "dose_intervals"]:
        assert_same_rows(getattr(register, name)(spark, odd), reference_sql(name), odd)


def test_loaded_tables_round_trip(spark, sf_small, scratch):
    extracts = register.read_extracts(spark, sf_small)
    register.load_register(spark, extracts, scratch)
    for name, df in extracts.items():
        back = register.read_register_table(spark, scratch, name)
        assert back.columns == register.SPECS[name].column_names
        assert back.exceptAll(df.select(*back.columns)).count() == 0
        assert df.select(*back.columns).exceptAll(back).count() == 0
    # Re-running on the same extracts leaves the same tables.
    register.load_register(spark, extracts, scratch)
    assert register.read_register_table(spark, scratch, "episode").count() == extracts["episode"].count()


def test_load_fails_before_writing(spark, sf_small, scratch):
    extracts = register.read_extracts(spark, sf_small)
    # Made-up bad extract: a person id that is not a number.
    bad = extracts["person"].withColumn("person_id", F.when(F.rand(1) < 0.01, F.lit("x")).otherwise(F.col("person_id").cast("string")))
    with pytest.raises(TypeCheckError):
        register.load_register(spark, {**extracts, "person": bad}, scratch)
    with pytest.raises(TypeCheckError):
        register.load_register(spark, {**extracts, "vaccine": extracts["vaccine"].drop("manufacturer")}, scratch)
    import os
    assert not os.path.exists(os.path.join(scratch, "episode"))


def test_date_range_reads_only_its_partitions(spark, sf_small):
    df = register.date_range_scan(spark, sf_small, "2021-03-01", "2021-03-05")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(vaccination_date" in plan
    assert register.date_range_scan(spark, sf_small, "2030-01-01", "2030-12-31").count() == 0


def test_incremental_merges_equal_all_at_once(spark, sf_small, scratch):
    episodes = spark.read.parquet(f"{sf_small}/air_episode.parquet")
    dates = [r[0] for r in episodes.select("extract_date").distinct().orderBy("extract_date").limit(40).collect()]
    part = episodes.where(F.col("extract_date").isin(dates))
    table = register.VersionedTable(spark, f"{scratch}/ep", register.EPISODE, compact_every=7)
    table.run(part.where(F.col("extract_date") <= F.lit(dates[20])))
    table.run(part)  # resumes at the first extract not yet merged
    table.merge(part.where(F.col("extract_date") == F.lit(dates[5])), dates[5])  # re-applying changes nothing
    table.compact()
    expected = register.current(part, "episode")
    got = table.table()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    # An older extract arriving after a compaction still counts.
    older = dates[0] - dt.timedelta(days=1)
    late = part.limit(3).withColumn("extract_date", F.lit(older)).withColumn("site", F.lit("late"))
    table.merge(late, older)
    expected = register.current(part.unionByName(late), "episode")
    got = table.table()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_delta_loader_matches_final_state(spark, sf_small, scratch):
    episodes = spark.read.parquet(f"{sf_small}/air_episode.parquet")
    dates = [r[0] for r in episodes.select("extract_date").distinct().orderBy("extract_date").limit(30).collect()]
    part = episodes.where(F.col("extract_date").isin(dates))
    loader = register.DeltaLoader(spark, f"{scratch}/delta")
    loader.run(part.where(F.col("extract_date") <= F.lit(dates[10])))
    loader.run(part)
    loader.load(part.where(F.col("extract_date") == F.lit(dates[-1])))  # harmless reload
    expected = register.delta_load_result(part)
    got = loader.table()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_late_extract_does_not_replace_newer_rows(spark, scratch):
    # Made-up extracts: that of 2 January is delivered last.
    def extract(day, *vaccinated):
        rows = [(10 * day + i, 1, 101, on, "s", "p", "l", dt.date(2022, 1, day)) for i, on in enumerate(vaccinated)]
        return spark.createDataFrame(rows, register.EPISODE.ddl)

    first, second = dt.date(2022, 1, 1), dt.date(2022, 1, 2)
    days = [extract(1, first), extract(3, first, None), extract(2, first, second, None)]
    loader = register.DeltaLoader(spark, f"{scratch}/delta")
    for day in days:
        loader.run(day)
    assert sorted(r.vaccination_id for r in loader.table().collect()) == [21, 30, 31]
    expected = register.delta_load_result(days[0].union(days[1]).union(days[2]))
    assert expected.exceptAll(loader.table()).count() == 0 == loader.table().exceptAll(expected).count()


def test_previous_in_group_across_many_partitions(spark):
    # Made-up rows: one very large group and several small ones.
    rows = [(1, 1, i, i * 10) for i in range(300)] + [(g, 2, i, i) for g in range(2, 40) for i in range(3)]
    df = spark.createDataFrame(rows, "g bigint, h bigint, o bigint, v bigint")
    got = previous_in_group(df, ["g", "h"], ["o"], ["v"], num_partitions=23).collect()
    expected = {}
    for g, h, o, v in rows:
        expected[(g, h, o)] = None if o == 0 else (o - 1) * (10 if g == 1 else 1)
    assert {(r.g, r.h, r.o): r.previous_v for r in got} == expected


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_groups_match_union_find(spark, data_root, folder):
    sf_mid = f"{data_root}/{folder}"
    got = {r.person_id: (r.group_id, r.group_size) for r in register.person_identity_groups(spark, sf_mid).collect()}
    _, rows = duckdb_rows("SELECT person_id, phone, email FROM air_person", sf_mid)
    nodes = {r[0] for r in rows}
    by_value = {}
    for pid, phone, email in rows:
        for kind, v in (("p", phone), ("e", email)):
            if v is not None:
                by_value.setdefault((kind, v), []).append(pid)
    pairs = [(ids[0], i) for ids in by_value.values() for i in ids[1:]]
    comp = _union_find(pairs, nodes)
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert got == {n: (c, sizes[c]) for n, c in comp.items()}


def test_linked_people_on_made_up_rows(spark, scratch):
    # Made-up person rows: 1-2 share a phone, 2-3 an email (in a later version), 4 is alone,
    # 5 and 6 differ only in email case so they stay apart.
    rows = [
        (1, "0400000001", "a@x.org"), (2, "0400000001", None), (2, None, "b@x.org"),
        (3, "0400000003", "b@x.org"), (4, None, None), (5, None, "C@x.org"), (6, None, "c@x.org"),
    ]
    people = spark.createDataFrame(rows, "person_id bigint, phone string, email string")
    links = star_links(people, "person_id", ["phone", "email"])
    vertices = people.select(F.col("person_id").alias("id")).distinct()
    comps = {r.id: r.component for r in connected_components(vertices, links).collect()}
    assert comps == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6}


def test_long_chain_components(spark):
    # Made-up chain 0-1-2-...-199 plus an isolated vertex.
    links = spark.createDataFrame([(i, i + 1) for i in range(199)], "src bigint, dst bigint")
    vertices = spark.createDataFrame([(i,) for i in range(201)], "id bigint")
    comps = {r.id: r.component for r in connected_components(vertices, links).collect()}
    assert all(comps[i] == 0 for i in range(200)) and comps[200] == 200


def test_star_links_do_not_pair_everyone(spark):
    recs = spark.createDataFrame([(i, "0400", None) for i in range(50)], "id bigint, phone string, email string")
    assert star_links(recs, "id", ["phone", "email"]).count() == 49


def test_approx_profile_bounds(spark, sf_mid):
    got = register.approx_distinct_profile(spark, sf_mid).collect()
    src = {"person": "air_person", "vaccine": "air_vaccine", "episode": "air_episode", "status": "air_status"}
    for r in got:
        _, ((n, exact),) = duckdb_rows(f"SELECT count(*), count(DISTINCT {r.column_name}) FROM {src[r.table_name]}", sf_mid)
        assert r.n_rows == n
        if exact < 1000:
            assert r.approx_distinct == exact, r
        else:
            assert abs(r.approx_distinct - exact) <= 0.05 * exact, r


def test_approx_monthly_people_bounds(spark, sf_mid):
    got = {(r.month, r.vaccine_id): (r.episodes, r.approx_people) for r in register.approx_monthly_people(spark, sf_mid).collect()}
    _, rows = duckdb_rows(
        "SELECT date_trunc('month', vaccination_date)::DATE, vaccine_id, count(DISTINCT vaccination_id), count(DISTINCT person_id) "
        "FROM air_episode WHERE vaccination_date IS NOT NULL GROUP BY 1, 2", sf_mid)
    assert len(got) == len(rows)
    for month, vaccine, episodes, people in rows:
        e, a = got[(month, vaccine)]
        assert e == episodes
        assert a == people if people < 500 else abs(a - people) <= 0.03 * people


def test_audit_lists_every_constraint(spark, sf_small):
    names = {r.constraint_name for r in register.register_audit(spark, sf_small).collect()}
    assert names == {c.name for c in register.audit_constraints()}
    assert len(names) == 11


def test_upsert_rule_on_made_up_rows(spark):
    d1, d2 = dt.date(2022, 1, 1), dt.date(2022, 1, 2)
    rows = [
        (1, 10, 101, d1, "A", "p", "L1", d1),
        (1, 10, 101, d1, "B", "p", "L1", d2),
        (1, 10, 101, d1, None, "p", "L1", d2),
        (2, 11, 101, None, "a", None, None, d1),
        (2, 11, 101, None, "a", None, None, d1),
    ]
    df = spark.createDataFrame(rows, register.EPISODE.ddl)
    got = {r.vaccination_id: r.site for r in register.current(df, "episode").collect()}
    assert got == {1: "B", 2: "a"}


@pytest.mark.parametrize("name", ["person", "status"])
def test_incremental_merges_for_every_dated_table(spark, sf_small, scratch, name):
    spec = register.SPECS[name]
    rows = spark.read.parquet(f"{sf_small}/{spec.source}.parquet")
    dates = [r[0] for r in rows.select("extract_date").distinct().orderBy("extract_date").limit(12).collect()]
    part = rows.where(F.col("extract_date").isin(dates))
    table = register.VersionedTable(spark, f"{scratch}/{name}", spec, compact_every=5)
    table.run(part.where(F.col("extract_date") <= F.lit(dates[6])))
    table.run(part)
    table.merge(part, dates[3])
    expected = register.current(part, name)
    got = table.table()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_status_lifecycle_on_made_up_rows(spark, scratch):
    d = dt.date
    # Made-up statuses: vaccination 1 completes then regresses; 2 only pending; 3 completes with odd spelling.
    rows = [
        (1, 1, "Pending", d(2022, 1, 1), d(2022, 1, 1)), (2, 1, "Completed", d(2022, 1, 2), d(2022, 1, 2)),
        (3, 1, "Pending", d(2022, 1, 2), d(2022, 1, 5)), (4, 2, "Pending", None, d(2022, 1, 1)),
        (5, 3, " completed ", d(2022, 1, 3), d(2022, 1, 3)), (5, 3, None, None, d(2022, 1, 4)),
    ]
    spark.createDataFrame(rows, register.STATUS.ddl).write.parquet(f"{scratch}/air_status.parquet")
    got = {r.vaccination_id: (r.n_rows, r.n_statuses, r.first_status, r.last_status, r.completed, r.regressed)
           for r in register.status_lifecycle(spark, scratch).collect()}
    assert got == {
        1: (3, 3, "Pending", "Pending", True, True),
        2: (1, 1, "Pending", "Pending", False, False),
        3: (2, 1, " completed ", None, True, False),
    }


def test_bad_values_are_not_merged(spark, scratch):
    # Made-up episode whose id is no number.
    row = {c: None for c in register.EPISODE.column_names} | {"vaccination_id": "x1", "extract_date": dt.date(2022, 1, 1)}
    ddl = register.EPISODE.ddl.replace("`vaccination_id` bigint", "`vaccination_id` string")
    bad = spark.createDataFrame([tuple(row.values())], ddl)
    table = register.VersionedTable(spark, f"{scratch}/table", register.EPISODE)
    for stored in (table, register.DeltaLoader(spark, f"{scratch}/delta")):
        with pytest.raises(TypeCheckError):
            stored.run(bad)
        assert stored.table().count() == 0


def test_answers_follow_a_replaced_table(spark, sf_small, scratch):
    for name in ("air_vaccine", "air_person", "air_episode", "air_status", "lab_lines", "question", "choice_option", "survey",
                 "survey_response", "text_response", "binary_response", "choice_response"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    jobs = {"air_vaccine": register.late_lookup_join, "lab_lines": lab.lab_report_ordered, "question": survey.score_free_form}
    for name, job in jobs.items():
        assert job(spark, scratch).count() > 0
        kept = spark.read.parquet(f"{sf_small}/{name}.parquet").limit(0)
        kept.write.mode("overwrite").parquet(f"{scratch}/{name}.parquet")
        left = job(spark, scratch)
        assert (left.where("vaccine_name is not null") if name == "air_vaccine" else left).count() == 0
