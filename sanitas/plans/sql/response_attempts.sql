-- with: _survey_model
SELECT surveyId, userEmail, surveyResponseId,
  row_number() OVER w AS attempt, numCorrect, numQuestions,
  lag(numCorrect) OVER w AS previousNumCorrect,
  numCorrect - lag(numCorrect) OVER w AS change
FROM overview
WINDOW w AS (PARTITION BY surveyId, userEmail ORDER BY surveyResponseId)
