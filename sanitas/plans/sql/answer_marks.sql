-- with: _survey_model
SELECT surveyResponseId, kind, questionId, answer, CAST(is_correct AS INTEGER) AS is_correct FROM marks
