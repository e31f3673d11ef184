-- with: _survey_model
SELECT surveyId, userEMail AS userEmail, CAST(count(*) AS BIGINT) AS responses, min(id) AS first_id, max(id) AS last_id
FROM survey_response GROUP BY surveyId, userEMail HAVING count(*) >= 2
