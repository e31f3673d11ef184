-- with: _survey_model
SELECT surveyResponseId, CAST(count(*) AS BIGINT) AS numQuestions, CAST(sum(is_correct) AS BIGINT) AS numCorrect FROM marks WHERE kind = 'binary' GROUP BY 1
