-- with: _survey_model
SELECT * FROM overview
