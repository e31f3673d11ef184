-- with: _survey_model
, answers AS (
  SELECT surveyResponseId, 'free_form' AS kind, questionId AS item, questionId AS q FROM text_response
  UNION ALL SELECT surveyResponseId, 'binary', questionId, questionId FROM binary_response
  UNION ALL SELECT r.surveyResponseId, 'choice', r.response, o.questionId
            FROM choice_response r JOIN choice_option o ON o.optionId = r.response
)
SELECT a.surveyResponseId, a.kind, a.item, sr.surveyId AS responseSurveyId, q.surveyId AS questionSurveyId
FROM answers a JOIN survey_response sr ON sr.id = a.surveyResponseId JOIN question q ON q.id = a.q
WHERE sr.surveyId <> q.surveyId
