-- with: _survey_model
SELECT surveyResponseId, numQuestions, numCorrect FROM totals
