"""Streaming jobs on small made-up inputs, delivered in waves with restarts in between."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from sanitas.functions.lab_fields import REQUIRED_COLUMNS
from sanitas.plans import lab
from sanitas.plans.register import EPISODE, current
from sanitas.streaming.episodes import EpisodeDailyCountStream, EpisodeUpsertStream
from sanitas.streaming.lab_feed import LabFeedStream

HEADER = ",".join(REQUIRED_COLUMNS)


def _line(case, dob="07/03/1980", ct="RSV: 7"):
    # Made-up person and test values.
    return ",".join([case, "Ann", "Lee", dob, "F", "", "1 Main St", "Town", "0800", "NT", "1/2/2022", "2/2/2022",
                     "PCR", "Swab", "", "", "", ct, "Pos", "Neg", "Neg"])


FILES = {
    "labfeed_20220101_00000.csv": [HEADER, _line("A"), _line("B"), _line("A")],
    "labfeed_20220102_00001.csv": [HEADER, _line("C"), _line("D", dob="31/02/1980")],
    "labfeed_20220103_00002.csv": [HEADER, _line("E", ct="RSV: 1; RSV: 2"), _line("F")],
    "labfeed_20220104_00003.csv": [HEADER, _line("G"), "", _line("H", ct="")],
}


def test_lab_feed_stream_processes_each_file_once(spark, scratch):
    stage, inbox = os.path.join(scratch, "stage"), os.path.join(scratch, "in")
    os.makedirs(stage)
    os.makedirs(inbox)
    for name, lines in FILES.items():
        with open(os.path.join(stage, name), "w", newline="") as fh:
            fh.write("".join(f'"{line}"\r\n' for line in lines))
    job = LabFeedStream(spark, inbox, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"),
                        max_files_per_trigger=1, batch_partitions=4)
    names = sorted(FILES)
    for wave in (names[:2], names[2:3], names[3:]):
        for name in wave:
            shutil.move(os.path.join(stage, name), os.path.join(inbox, name))
        job.run_available()
    job.run_available()  # a restart with nothing new changes nothing

    rows = [(n, i + 1, f'"{line}"\r') for n, lines in FILES.items() for i, line in enumerate(lines)]
    batch = lab.LabFeed(spark.createDataFrame(rows, "feed_file string, line_no bigint, line string"))
    got, want = job.report(), batch.report()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert {r.feed_file for r in got.collect()} == {names[0], names[3]}
    errors = {(r.feed_file, r.line_no, r.code) for r in job.errors().collect()}
    assert errors == {(names[1], 3, "bad_date"), (names[2], 2, "ct_duplicate_key")}


def test_small_lab_files_share_a_micro_batch(spark, scratch):
    inbox, sizes = os.path.join(scratch, "in"), []
    os.makedirs(inbox)
    for i in range(12):
        # The last file alone is larger than a whole batch may be.
        lines = [HEADER, *[_line(f"{i}-{n}") for n in range(200 if i == 11 else 2)]]
        with open(os.path.join(inbox, f"labfeed_20220101_{i:05}.csv"), "w", newline="") as fh:
            sizes.append(fh.write("".join(f'"{line}"\r\n' for line in lines)))
    job = LabFeedStream(spark, inbox, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"), batch_partitions=2,
                        max_bytes_per_trigger=sum(sizes[:11]))
    job.run_available()
    batches = spark.read.parquet(job.reports_dir).groupBy("feed_file").agg(F.collect_set("batch_id").alias("ids")).collect()
    assert len(batches) == 12 and all(len(r.ids) == 1 for r in batches)
    assert len({r.ids[0] for r in batches}) <= 3
    assert job.report().count() == 11 * 2 + 200


def _episodes(spark, rows):
    return spark.createDataFrame(rows, EPISODE.ddl)


def test_episode_streams_keep_newest_and_count_late_rows(spark, scratch):
    d = dt.date
    extracts = [
        [(1, 10, 101, d(2022, 1, 1), "A", "p", "L1", d(2022, 1, 2)), (2, 11, 101, d(2022, 1, 1), "B", "p", "L1", d(2022, 1, 2))],
        [(1, 10, 101, d(2022, 1, 1), "A2", "p", "L1", d(2022, 1, 5)), (3, 12, 102, d(2021, 12, 1), "C", None, None, d(2022, 1, 5))],
        # An older extract arriving last must not overwrite newer versions.
        [(1, 10, 101, d(2022, 1, 1), "OLD", "p", "L1", d(2022, 1, 1)), (2, 11, 101, d(2022, 1, 1), "B", "p", "L1", d(2022, 1, 2))],
    ]
    inbox = os.path.join(scratch, "in")
    upsert = EpisodeUpsertStream(spark, inbox, os.path.join(scratch, "up"), os.path.join(scratch, "up_ckpt"), state_partitions=4)
    counts = EpisodeDailyCountStream(spark, inbox, os.path.join(scratch, "ct"), os.path.join(scratch, "ct_ckpt"), state_partitions=4)
    for i, rows in enumerate(extracts):
        _episodes(spark, rows).coalesce(1).write.parquet(os.path.join(scratch, f"stage{i}"))
        (part,) = [f for f in os.listdir(os.path.join(scratch, f"stage{i}")) if f.endswith(".parquet")]
        os.makedirs(inbox, exist_ok=True)
        shutil.move(os.path.join(scratch, f"stage{i}", part), os.path.join(inbox, f"extract{i}.parquet"))
        upsert.run_available()
        counts.run_available()
    everything = _episodes(spark, [r for rows in extracts for r in rows])
    want = current(everything, "episode")
    got = upsert.table()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert {r.vaccination_id: r.site for r in got.collect()}[1] == "A2"
    per_day = {r.vaccination_date: r.episodes for r in counts.table().collect()}
    assert per_day == {d(2022, 1, 1): 2, d(2021, 12, 1): 1}


def test_score_stream_counts_a_replayed_answer_once(spark, scratch):
    from sanitas.plans.survey import model_from_tables, score_totals_of
    from sanitas.streaming.scores import BINARY_DDL, CHOICE_DDL, TEXT_DDL, ScoreStream

    # Made-up keys and answers: a text, a yes/no and a choice question.
    questions = spark.createDataFrame(
        [(10, 1, "colour?", "blue", None, None), (11, 1, "yes?", None, True, None), (12, 1, "pick", None, None, 32)],
        "id bigint, surveyId bigint, questionText string, freeFormAnswer string, binaryAnswer boolean, correctOptionId bigint",
    )
    waves = [
        {"text": [(1, 10, "blue"), (2, 10, "Blue")], "binary": [(1, 11, True)], "choice": [(1, 32)]},
        {"text": [(3, 10, "blue ")], "binary": [(2, 11, False), (3, 11, True)], "choice": [(2, 31), (2, 32)]},
    ]
    ddls = {"text": TEXT_DDL, "binary": BINARY_DDL, "choice": CHOICE_DDL}
    dirs = {k: os.path.join(scratch, "in", k) for k in ddls}
    job = ScoreStream(spark, questions, dirs, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"), state_partitions=4)
    for i, wave in enumerate(waves):
        for kind, rows in wave.items():
            spark.createDataFrame(rows, ddls[kind]).coalesce(1).write.parquet(os.path.join(scratch, f"stage{i}{kind}"))
            (part,) = [f for f in os.listdir(os.path.join(scratch, f"stage{i}{kind}")) if f.endswith(".parquet")]
            os.makedirs(dirs[kind], exist_ok=True)
            shutil.copy(os.path.join(scratch, f"stage{i}{kind}", part), os.path.join(dirs[kind], f"w{i}.parquet"))
            if i == 1 and kind == "text":
                # The first wave's text answers are delivered again under another name.
                shutil.copy(os.path.join(dirs[kind], "w0.parquet"), os.path.join(dirs[kind], "replay.parquet"))
        job.run_available()
    tables = {
        "question": questions,
        "text_response": spark.createDataFrame([r for w in waves for r in w["text"]], TEXT_DDL),
        "binary_response": spark.createDataFrame([r for w in waves for r in w["binary"]], BINARY_DDL),
        "choice_response": spark.createDataFrame([r for w in waves for r in w["choice"]], CHOICE_DDL),
        "survey": spark.createDataFrame([(1, "S")], "id bigint, name string"),
        "choice_option": spark.createDataFrame([], "optionId bigint, questionId bigint, optionText string"),
        "survey_response": spark.createDataFrame([], "id bigint, surveyId bigint, userName string, userEMail string"),
    }
    want = score_totals_of(model_from_tables(tables))
    got = job.table()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert {r.surveyResponseId: (r.numQuestions, r.numCorrect) for r in got.collect()} == {1: (3, 3), 2: (4, 1), 3: (2, 1)}
