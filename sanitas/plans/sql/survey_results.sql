-- with: _survey_model
SELECT surveyId, surveyName, CAST(count(*) AS BIGINT) AS responses,
       CAST(count(*) FILTER (WHERE percentageCorrect = 1) AS BIGINT) AS full_marks,
       avg(numCorrect / numQuestions) AS mean_fraction, CAST(sum(numQuestions) AS BIGINT) AS answers_counted
FROM overview GROUP BY surveyId, surveyName
