import pytest

from sanitas.plans import survey
from sanitas.plans.reference_sql import reference_sql
from tests.oracle import assert_same_rows

SQL_CHECKED = [
    "score_free_form",
    "score_binary",
    "score_multiple_choice",
    "score_totals",
    "answer_marks",
    "response_overview",
    "response_overview_exact",
    "unanswered_responses",
    "cross_survey_answers",
    "question_difficulty",
    "question_discrimination",
    "option_popularity",
    "survey_results",
    "top_respondents",
    "repeat_respondents",
    "near_miss_answers",
    "response_attempts",
]


def test_model_views_and_counts(spark, sf_small):
    counts = {r.table_name: r.n_rows for r in survey.survey_model(spark, sf_small).collect()}
    assert set(counts) == {s.name for s in survey.MODEL}
    assert spark.table("MultipleChoiceAnswer").columns == ["questionId", "optionId"]
    assert spark.table("SurveyResponse").columns == ["id", "surveyId", "userName", "userEMail"]


def test_overview_view_is_registered(spark, sf_small):
    survey.response_overview(spark, sf_small)
    assert spark.table("ResponseOverview").count() > 0


def test_totals_bounds(spark, sf_small):
    t = survey.score_totals(spark, sf_small)
    assert t.where("numQuestions < 1 or numCorrect < 0 or numCorrect > numQuestions").count() == 0


def _tiny_model(spark):
    """The worked scoring cases: survey 1 with a text, a yes/no and a choice question."""
    tables = {
        "survey": spark.createDataFrame([(1, "S1"), (2, "S2")], "id bigint, name string"),
        "question": spark.createDataFrame(
            [
                (10, 1, "colour?", "blue", None, None),
                (11, 1, "yes?", None, True, None),
                (12, 1, "pick", None, None, 32),
                (20, 2, "other yes?", None, True, None),
            ],
            "id bigint, surveyId bigint, questionText string, freeFormAnswer string, binaryAnswer boolean, correctOptionId bigint",
        ),
        "choice_option": spark.createDataFrame(
            [(31, 12, "a"), (32, 12, "b"), (33, 12, "c")], "optionId bigint, questionId bigint, optionText string"
        ),
        "survey_response": spark.createDataFrame(
            [(i, 1, f"u{i}", f"u{i}@example.org") for i in range(1, 8)],
            "id bigint, surveyId bigint, userName string, userEMail string",
        ),
        "text_response": spark.createDataFrame(
            [(1, 10, "blue"), (2, 10, "Blue"), (4, 10, "blue"), (5, 10, "blue ")],
            "surveyResponseId bigint, questionId bigint, response string",
        ),
        "binary_response": spark.createDataFrame(
            [(1, 11, True), (2, 11, True), (3, 11, True), (4, 11, True), (5, 11, False), (7, 20, True)],
            "surveyResponseId bigint, questionId bigint, response boolean",
        ),
        "choice_response": spark.createDataFrame(
            [(1, 32), (2, 32), (4, 31), (4, 32), (5, 33)], "surveyResponseId bigint, response bigint"
        ),
    }
    return survey.model_from_tables(tables)


def test_worked_scoring_cases(spark):
    ov = survey.overview_of(_tiny_model(spark))
    got = {r.surveyResponseId: (r.numCorrect, r.numQuestions, r.percentageCorrect) for r in ov.collect()}
    assert got == {
        1: (3, 3, 1),
        2: (2, 3, 0),
        3: (1, 1, 1),
        4: (3, 4, 0),
        5: (0, 3, 0),
        7: (1, 1, 1),
    }


def test_equal_partial_rows_survive(spark):
    model = _tiny_model(spark)
    marks = survey.answer_marks_of(model).where("surveyResponseId = 1").collect()
    assert sorted(m.kind for m in marks) == ["binary", "choice", "free_form"]


@pytest.mark.parametrize("name", ["survey_model", "survey_audit"])
def test_model_and_audit_match_sql(spark, sf_mid, name):
    assert_same_rows(getattr(survey, name)(spark, sf_mid), reference_sql(name), sf_mid)
