-- Shared CTEs: the survey model's answer-key tables split out of question.
WITH ffq AS (SELECT id AS questionId, freeFormAnswer AS answer FROM question WHERE freeFormAnswer IS NOT NULL),
bq AS (SELECT id AS questionId, binaryAnswer AS answer FROM question WHERE binaryAnswer IS NOT NULL),
mca AS (SELECT id AS questionId, correctOptionId AS optionId FROM question WHERE correctOptionId IS NOT NULL),
marks AS (
  SELECT r.surveyResponseId, 'free_form' AS kind, r.questionId, r.response AS answer,
         CASE WHEN r.response = q.answer THEN 1 ELSE 0 END AS is_correct
  FROM text_response r JOIN ffq q ON r.questionId = q.questionId
  UNION ALL
  SELECT r.surveyResponseId, 'binary', r.questionId, CASE WHEN r.response THEN 'true' ELSE 'false' END,
         CASE WHEN r.response = q.answer THEN 1 ELSE 0 END
  FROM binary_response r JOIN bq q ON r.questionId = q.questionId
  UNION ALL
  SELECT r.surveyResponseId, 'choice', q.questionId, CAST(r.response AS VARCHAR),
         CASE WHEN r.response IS NOT DISTINCT FROM q.optionId THEN 1 ELSE 0 END
  FROM choice_response r LEFT JOIN mca q ON r.response = q.optionId
),
totals AS (
  SELECT surveyResponseId, CAST(count(*) AS BIGINT) AS numQuestions, CAST(sum(is_correct) AS BIGINT) AS numCorrect
  FROM marks GROUP BY surveyResponseId
),
overview AS (
  SELECT sr.userName, sr.userEMail AS userEmail, t.surveyResponseId, s.id AS surveyId, s.name AS surveyName,
         t.numCorrect, t.numQuestions, CAST(t.numCorrect // t.numQuestions AS BIGINT) AS percentageCorrect
  FROM totals t JOIN survey_response sr ON sr.id = t.surveyResponseId JOIN survey s ON s.id = sr.surveyId
)
