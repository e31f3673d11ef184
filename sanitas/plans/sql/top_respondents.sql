-- with: _survey_model
SELECT surveyId, surveyResponseId, userName, userEmail, numCorrect, numQuestions, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY surveyId ORDER BY numCorrect DESC, numQuestions ASC) AS INTEGER) AS rank
  FROM overview) WHERE rank <= 10
