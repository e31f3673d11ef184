import os

from sanitas.__main__ import jobs, main


def test_job_list_holds_only_frame_jobs():
    names = set(jobs())
    assert {"response_overview", "lab_report", "register_load", "episode_upsert"} <= names
    assert not names & {"load_model", "read_extracts", "loaded_register"}


def test_runs_a_job_to_csv(spark, sf_small, scratch):
    out = os.path.join(scratch, "results")
    assert main(["survey_results", sf_small, out, "--format", "csv"]) == 0
    back = spark.read.option("header", "true").csv(out)
    assert back.columns == ["surveyId", "surveyName", "responses", "full_marks", "mean_fraction", "answers_counted"]
    assert back.count() > 0
