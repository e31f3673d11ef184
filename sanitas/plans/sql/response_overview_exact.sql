-- with: _survey_model
SELECT *, 100.0 * numCorrect / numQuestions AS percentExact FROM overview
