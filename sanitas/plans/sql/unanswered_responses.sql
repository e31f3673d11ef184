-- with: _survey_model
SELECT sr.id, sr.surveyId, sr.userName, sr.userEMail AS userEmail,
       CASE WHEN s.id IS NULL THEN 'no_survey' ELSE 'no_counted_answers' END AS reason
FROM survey_response sr LEFT JOIN survey s ON s.id = sr.surveyId
WHERE sr.id NOT IN (SELECT surveyResponseId FROM overview)
