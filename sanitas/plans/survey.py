"""Questionnaire scoring: the ten-table survey model, answer marks and scores.

The stored tables hold the answer keys as three nullable columns of
``question``; the model splits them into the subtype tables FreeFormQuestion,
BinaryQuestion and MultipleChoiceAnswer.  Scoring follows the model's view:

* free-form and yes/no answers join their key on ``questionId``; answers to
  questions without a key of that type drop out; text compares exactly;
* a selected option matches every key row with that option id, whatever the
  question; an unmatched selection still counts as a (wrong) answer;
* ``numQuestions`` counts answers given, not questions asked, and
  ``percentageCorrect`` is integer division, so it is 1 only for full marks.

Every answer becomes one *mark* row first.  Per-response totals are a single
aggregate over the marks, done before any join to responses or surveys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sanitas.operators.constraints import Constraint, run_constraints
from sanitas.operators.ranking import range_positions, top_with_ties
from sanitas.operators.sequence import previous_in_group
from sanitas.sources.csv_records import read_csv_table
from sanitas.sources.tables import read_table
from sanitas.specs import ForeignKey, TableSpec

SOURCE_TABLES = [
    "survey",
    "question",
    "choice_option",
    "survey_response",
    "text_response",
    "binary_response",
    "choice_response",
]

# The model's tables with their declared columns, keys and references.
MODEL = [
    TableSpec("Survey", (("id", "bigint"), ("name", "string")), source="survey",
              primary_key=("id",), required=("name",)),
    TableSpec("Question", (("id", "bigint"), ("surveyId", "bigint"), ("questionText", "string")),
              source="question", primary_key=("id",), required=("surveyId", "questionText"),
              foreign_keys=(ForeignKey(("surveyId",), "Survey", ("id",)),)),
    TableSpec("FreeFormQuestion", (("questionId", "bigint"), ("answer", "string")), source="question",
              primary_key=("questionId",), required=("answer",),
              foreign_keys=(ForeignKey(("questionId",), "Question", ("id",)),)),
    TableSpec("BinaryQuestion", (("questionId", "bigint"), ("answer", "boolean")), source="question",
              primary_key=("questionId",), required=("answer",),
              foreign_keys=(ForeignKey(("questionId",), "Question", ("id",)),)),
    TableSpec("MultipleChoiceOption",
              (("optionId", "bigint"), ("questionId", "bigint"), ("optionText", "string")),
              source="choice_option", primary_key=("optionId",), required=("questionId", "optionText"),
              foreign_keys=(ForeignKey(("questionId",), "Question", ("id",)),)),
    TableSpec("MultipleChoiceAnswer", (("questionId", "bigint"), ("optionId", "bigint")), source="question",
              primary_key=("questionId",), required=("optionId",),
              foreign_keys=(ForeignKey(("questionId", "optionId"), "MultipleChoiceOption",
                                       ("questionId", "optionId")),)),
    TableSpec("SurveyResponse",
              (("id", "bigint"), ("surveyId", "bigint"), ("userName", "string"), ("userEMail", "string")),
              source="survey_response", primary_key=("id",), required=("surveyId", "userName", "userEMail"),
              foreign_keys=(ForeignKey(("surveyId",), "Survey", ("id",)),)),
    TableSpec("FreeFormResponse",
              (("surveyResponseId", "bigint"), ("questionId", "bigint"), ("response", "string")),
              source="text_response", primary_key=("surveyResponseId", "questionId"),
              required=("surveyResponseId", "questionId", "response"),
              foreign_keys=(ForeignKey(("surveyResponseId",), "SurveyResponse", ("id",)),
                            ForeignKey(("questionId",), "FreeFormQuestion", ("questionId",)))),
    TableSpec("BinaryResponse",
              (("surveyResponseId", "bigint"), ("questionId", "bigint"), ("response", "boolean")),
              source="binary_response", primary_key=("surveyResponseId", "questionId"),
              required=("surveyResponseId", "questionId", "response"),
              foreign_keys=(ForeignKey(("surveyResponseId",), "SurveyResponse", ("id",)),
                            ForeignKey(("questionId",), "BinaryQuestion", ("questionId",)))),
    TableSpec("MultipleChoiceResponse", (("surveyResponseId", "bigint"), ("response", "bigint")),
              source="choice_response", primary_key=("surveyResponseId", "response"),
              required=("surveyResponseId", "response"),
              foreign_keys=(ForeignKey(("surveyResponseId",), "SurveyResponse", ("id",)),
                            ForeignKey(("response",), "MultipleChoiceOption", ("optionId",)))),
]

# Which stored key column of ``question`` feeds each answer-key table.
_KEY_COLUMN = {
    "FreeFormQuestion": "freeFormAnswer",
    "BinaryQuestion": "binaryAnswer",
    "MultipleChoiceAnswer": "correctOptionId",
}


def model_from_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the ten model tables, by model name, from the stored tables.

    Rows are taken as stored; answer-key tables take the question rows whose
    key column of that type is set.
    """
    model: dict[str, DataFrame] = {}
    for spec in MODEL:
        src = tables[spec.source]
        if spec.name in _KEY_COLUMN:
            key = _KEY_COLUMN[spec.name]
            value_col = spec.column_names[1]
            df = src.where(F.col(key).isNotNull()).select(
                F.col("id").alias("questionId"), F.col(key).alias(value_col)
            )
        else:
            df = src.select(*spec.column_names)
        model[spec.name] = df.select(*[F.col(c).cast(t).alias(c) for c, t in spec.columns])
    return model


def load_model(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the stored survey tables from ``data_dir`` and build the model."""
    return model_from_tables({n: read_table(spark, data_dir, n) for n in SOURCE_TABLES})


def register_model_views(model: dict[str, DataFrame]) -> None:
    """Make every model table queryable in SQL under its model name."""
    for name, df in model.items():
        df.createOrReplaceTempView(name)


# ---------------------------------------------------------------- marks


def _free_form_marks(model) -> DataFrame:
    key = model["FreeFormQuestion"]
    r = model["FreeFormResponse"]
    return r.join(key, "questionId").select(
        "surveyResponseId",
        F.lit("free_form").alias("kind"),
        "questionId",
        F.col("response").alias("answer"),
        F.when(F.col("response") == F.col("answer"), 1).otherwise(0).alias("is_correct"),
    )


def _binary_marks(model) -> DataFrame:
    key = model["BinaryQuestion"].withColumnRenamed("answer", "key")
    r = model["BinaryResponse"]
    return r.join(key, "questionId").select(
        "surveyResponseId",
        F.lit("binary").alias("kind"),
        "questionId",
        F.col("response").cast("string").alias("answer"),
        F.when(F.col("response") == F.col("key"), 1).otherwise(0).alias("is_correct"),
    )


def _choice_marks(model) -> DataFrame:
    key = (
        model["MultipleChoiceAnswer"].select(
            F.col("questionId").alias("keyQuestionId"), F.col("optionId").alias("keyOptionId")
        )
    )
    r = model["MultipleChoiceResponse"]
    joined = r.join(key, r["response"] == key["keyOptionId"], "left")
    return joined.select(
        "surveyResponseId",
        F.lit("choice").alias("kind"),
        F.col("keyQuestionId").alias("questionId"),
        F.col("response").cast("string").alias("answer"),
        F.when(F.col("response").eqNullSafe(F.col("keyOptionId")), 1).otherwise(0).alias("is_correct"),
    )


_MARKERS = {"free_form": _free_form_marks, "binary": _binary_marks, "choice": _choice_marks}


def answer_marks_of(model: dict[str, DataFrame]) -> DataFrame:
    """One row per counted answer: ``surveyResponseId, kind, questionId, answer, is_correct``."""
    marks = [m(model) for m in _MARKERS.values()]
    return reduce(DataFrame.unionByName, marks).select(
        "surveyResponseId", "kind", "questionId", "answer", F.col("is_correct").cast("int")
    )


def _score(marks: DataFrame) -> DataFrame:
    return marks.groupBy("surveyResponseId").agg(
        F.count(F.lit(1)).alias("numQuestions"),
        F.sum("is_correct").cast("bigint").alias("numCorrect"),
    )


def score_kind(model: dict[str, DataFrame], kind: str) -> DataFrame:
    """Per-response counts for one answer type: ``surveyResponseId, numQuestions, numCorrect``."""
    return _score(_MARKERS[kind](model))


def score_totals_of(model: dict[str, DataFrame]) -> DataFrame:
    """Per-response totals over all three answer types.

    Summing the per-type counts equals counting the stacked marks, so this is
    one aggregate (with map-side partial aggregation) instead of three plus a
    second-level sum.
    """
    return _score(answer_marks_of(model))


def overview_of(model: dict[str, DataFrame], exact: bool = False, view_name: str | None = None) -> DataFrame:
    """The response overview: one row per scored response of an existing survey."""
    totals = score_totals_of(model)
    responses = model["SurveyResponse"]
    surveys = model["Survey"].select(F.col("id").alias("surveyId"), F.col("name").alias("surveyName"))
    joined = totals.join(responses, totals["surveyResponseId"] == responses["id"]).join(surveys, "surveyId")
    cols = [
        "userName",
        F.col("userEMail").alias("userEmail"),
        "surveyResponseId",
        "surveyId",
        "surveyName",
        "numCorrect",
        "numQuestions",
        F.expr("numCorrect div numQuestions").cast("bigint").alias("percentageCorrect"),
    ]
    if exact:
        cols.append((F.lit(100.0) * F.col("numCorrect") / F.col("numQuestions")).cast("double").alias("percentExact"))
    out = joined.select(*cols)
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out


def audit_constraints() -> list[Constraint]:
    """The model's declared NOT NULL, primary-key and foreign-key rules."""
    out: list[Constraint] = []
    for spec in MODEL:
        for c in spec.required:
            out.append(Constraint("nn", spec.name, (c,), f"nn:{spec.name}.{c}"))
    for spec in MODEL:
        out.append(Constraint("pk", spec.name, spec.primary_key,
                              f"pk:{spec.name}({','.join(spec.primary_key)})"))
    for spec in MODEL:
        for fk in spec.foreign_keys:
            name = f"fk:{spec.name}({','.join(fk.columns)})->{fk.parent}({','.join(fk.parent_columns)})"
            out.append(Constraint("fk", spec.name, fk.columns, name, fk.parent, fk.parent_columns))
    return out


# ---------------------------------------------------------------- queries


def survey_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ten model tables as views and report their row counts."""
    model = load_model(spark, data_dir)
    register_model_views(model)
    counts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
              for name, df in model.items()]
    return reduce(DataFrame.unionByName, counts)


def score_free_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_kind(load_model(spark, data_dir), "free_form")


def score_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_kind(load_model(spark, data_dir), "binary")


def score_multiple_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_kind(load_model(spark, data_dir), "choice")


def score_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_totals_of(load_model(spark, data_dir))


def answer_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    return answer_marks_of(load_model(spark, data_dir))


def response_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores per response, also registered as the view ``ResponseOverview``."""
    return overview_of(load_model(spark, data_dir), view_name="ResponseOverview")


def response_overview_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview_of(load_model(spark, data_dir), exact=True)


def survey_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per declared constraint of the model, zero counts included."""
    return run_constraints(load_model(spark, data_dir), audit_constraints())


def unanswered_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses missing from the overview, with the reason they drop out."""
    model = load_model(spark, data_dir)
    responses = model["SurveyResponse"]
    surveys = model["Survey"].select(F.col("id").alias("_sid"), F.lit(True).alias("_has_survey"))
    scored = score_totals_of(model).select(F.col("surveyResponseId").alias("_rid"), F.lit(True).alias("_scored"))
    j = (responses.join(surveys, responses["surveyId"] == surveys["_sid"], "left")
         .join(scored, responses["id"] == scored["_rid"], "left"))
    reason = F.when(F.col("_has_survey").isNull(), "no_survey").when(F.col("_scored").isNull(), "no_counted_answers")
    return j.select(
        "id", "surveyId", "userName", F.col("userEMail").alias("userEmail"), reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def cross_survey_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to a question of another survey than the response's own."""
    model = load_model(spark, data_dir)
    options = (model["MultipleChoiceOption"].select(
        F.col("optionId").alias("_opt"), F.col("questionId").alias("_q")))
    answers = reduce(DataFrame.unionByName, [
        model["FreeFormResponse"].select("surveyResponseId", F.lit("free_form").alias("kind"),
                                         F.col("questionId").alias("item"), F.col("questionId").alias("_q")),
        model["BinaryResponse"].select("surveyResponseId", F.lit("binary").alias("kind"),
                                       F.col("questionId").alias("item"), F.col("questionId").alias("_q")),
        model["MultipleChoiceResponse"].join(options, F.col("response") == F.col("_opt"))
        .select("surveyResponseId", F.lit("choice").alias("kind"), F.col("response").alias("item"), "_q"),
    ])
    questions = model["Question"].select(F.col("id").alias("_q"), F.col("surveyId").alias("questionSurveyId"))
    responses = model["SurveyResponse"].select(F.col("id").alias("surveyResponseId"), F.col("surveyId").alias("responseSurveyId"))
    j = answers.join(questions, "_q").join(responses, "surveyResponseId")
    return j.where(F.col("responseSurveyId") != F.col("questionSurveyId")).select(
        "surveyResponseId", "kind", "item", "responseSurveyId", "questionSurveyId"
    )


def question_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question, how a right answer correlates with the share of right answers to the rest of the questionnaire.

    A negative value hints at a wrong answer key.  Answers that are the only
    one of their response, or name no response, are left out.
    """
    model = load_model(spark, data_dir)
    options = model["MultipleChoiceOption"].select("questionId", F.col("optionId").alias("response"))
    keys = model["MultipleChoiceAnswer"]
    chosen = model["MultipleChoiceResponse"].join(options, "response").join(keys, "questionId").select(
        "surveyResponseId", "questionId", (F.col("response") == F.col("optionId")).cast("int").alias("is_correct")
    )
    typed = _free_form_marks(model).unionByName(_binary_marks(model)).select(*chosen.columns)
    marks = typed.unionByName(chosen)
    totals = marks.groupBy("surveyResponseId").agg(F.count(F.lit(1)).alias("n"), F.sum("is_correct").alias("correct"))
    rest = (F.col("correct") - F.col("is_correct")) / (F.col("n") - 1)
    scored = marks.join(totals.where("n > 1"), "surveyResponseId").select("questionId", "is_correct", rest.alias("rest"))
    varies = (F.min("is_correct") < F.max("is_correct")) & (F.min("rest") < F.max("rest"))
    spread = F.stddev_pop("is_correct") * F.stddev_pop("rest")
    return scored.groupBy("questionId").agg(
        F.count(F.lit(1)).alias("marks"),
        F.avg("is_correct").alias("correct_rate"),
        F.when(varies, F.round(F.try_divide(F.covar_pop("is_correct", "rest"), spread), 6)).alias("discrimination"),
    )


def question_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyed question and answer type: answers, correct answers and their rate."""
    marks = answer_marks_of(load_model(spark, data_dir)).where(F.col("questionId").isNotNull())
    agg = marks.groupBy("questionId", "kind").agg(
        F.count(F.lit(1)).alias("answers"), F.sum("is_correct").cast("bigint").alias("correct")
    )
    return agg.withColumn("correct_rate", (F.col("correct") / F.col("answers")).cast("double"))


def option_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selections per option, their share within the question, and whether it is the key."""
    model = load_model(spark, data_dir)
    picks = model["MultipleChoiceResponse"].groupBy(F.col("response").alias("optionId")).agg(
        F.count(F.lit(1)).alias("picks"))
    keys = model["MultipleChoiceAnswer"].select(
        F.col("questionId").alias("_kq"), F.col("optionId").alias("_ko"))
    options = model["MultipleChoiceOption"].select("optionId", "questionId")
    j = (options.join(picks, "optionId", "left")
         .join(keys, (F.col("questionId") == F.col("_kq")) & (F.col("optionId") == F.col("_ko")), "left"))
    total = F.sum("picks").over(Window.partitionBy("questionId"))
    out = j.select(
        "optionId", "questionId",
        F.coalesce(F.col("picks"), F.lit(0)).cast("bigint").alias("picks"),
        F.col("_kq").isNotNull().alias("is_key"),
    )
    return out.withColumn("share", F.when(total > 0, F.col("picks") / total).cast("double")).select(
        "optionId", "questionId", "picks", "share", "is_key")


def survey_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per survey: scored responses, full marks, mean fraction correct, answers counted."""
    ov = overview_of(load_model(spark, data_dir))
    return ov.groupBy("surveyId", "surveyName").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("percentageCorrect") == 1).alias("full_marks"),
        F.avg(F.col("numCorrect") / F.col("numQuestions")).cast("double").alias("mean_fraction"),
        F.sum("numQuestions").cast("bigint").alias("answers_counted"),
    )


def top_respondents(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best responses of each survey by correct answers, then fewer answers; ties kept."""
    ov = overview_of(load_model(spark, data_dir))
    top = top_with_ties(ov, ["surveyId"], [F.desc("numCorrect"), F.asc("numQuestions")], k)
    return top.select("surveyId", "surveyResponseId", "userName", "userEmail", "numCorrect", "numQuestions", "rank")


def repeat_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who submitted one survey more than once, emails compared as stored."""
    r = read_table(spark, data_dir, "survey_response")
    return (
        r.groupBy("surveyId", F.col("userEMail").alias("userEmail"))
        .agg(F.count(F.lit(1)).alias("responses"), F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .where(F.col("responses") >= 2)
    )


@F.pandas_udf(T.StringType())
def _loose_text(s):
    import unicodedata

    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower())


def near_miss_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-form answers wrong only by case, surrounding spaces or Unicode form, per question."""
    model = load_model(spark, data_dir)
    key = model["FreeFormQuestion"].withColumn("loose_answer", _loose_text("answer"))
    joined = model["FreeFormResponse"].join(key, "questionId")
    exact = F.col("response") == F.col("answer")
    # Exact matches reach the normaliser as nulls, so only inexact answers pay for it.
    loose = _loose_text(F.when(~exact, F.col("response"))) == F.col("loose_answer")
    agg = joined.groupBy("questionId").agg(
        F.count(F.lit(1)).alias("answers"),
        F.count_if(exact).alias("exact_matches"),
        F.count_if(F.coalesce(loose, F.lit(False))).alias("near_misses"),
    )
    return agg.where(F.col("near_misses") > 0)


def response_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored submissions of one survey by one user, numbered in id order, with the change since the last.

    A user is the email as stored.  Users who submit many times are handled
    without putting all their attempts in one task: both the attempt number
    and the previous score come from range-partitioned lookups.
    """
    ov = overview_of(load_model(spark, data_dir)).select(
        "surveyId", "userEmail", "surveyResponseId", "numCorrect", "numQuestions"
    )
    numbered = range_positions(ov, ["surveyId", "userEmail"], ["surveyResponseId"], position_col="attempt")
    with_prev = previous_in_group(numbered, ["surveyId", "userEmail"], ["surveyResponseId"], ["numCorrect"])
    return with_prev.select(
        "surveyId", "userEmail", "surveyResponseId", "attempt", "numCorrect", "numQuestions",
        F.col("previous_numCorrect").alias("previousNumCorrect"),
        (F.col("numCorrect") - F.col("previous_numCorrect")).alias("change"),
    )


def load_answer_file(spark: SparkSession, path: str) -> DataFrame:
    """Free-form answers of a CSV file, with the line on which each record starts.

    The file is read in parts, wherever Spark divides it, although answers hold
    commas, quotes and line breaks.
    """
    answers = next(spec for spec in MODEL if spec.source == "text_response")
    return read_csv_table(spark, path, answers)
