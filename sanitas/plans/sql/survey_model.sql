-- Row counts of the ten model tables built from the stored tables.
SELECT 'Survey' AS table_name, count(*) AS n_rows FROM survey
UNION ALL SELECT 'Question' AS table_name, count(*) AS n_rows FROM question
UNION ALL SELECT 'FreeFormQuestion' AS table_name, count(*) AS n_rows FROM (SELECT id AS questionId, freeFormAnswer AS answer FROM question WHERE freeFormAnswer IS NOT NULL)
UNION ALL SELECT 'BinaryQuestion' AS table_name, count(*) AS n_rows FROM (SELECT id AS questionId, binaryAnswer AS answer FROM question WHERE binaryAnswer IS NOT NULL)
UNION ALL SELECT 'MultipleChoiceOption' AS table_name, count(*) AS n_rows FROM choice_option
UNION ALL SELECT 'MultipleChoiceAnswer' AS table_name, count(*) AS n_rows FROM (SELECT id AS questionId, correctOptionId AS optionId FROM question WHERE correctOptionId IS NOT NULL)
UNION ALL SELECT 'SurveyResponse' AS table_name, count(*) AS n_rows FROM survey_response
UNION ALL SELECT 'FreeFormResponse' AS table_name, count(*) AS n_rows FROM text_response
UNION ALL SELECT 'BinaryResponse' AS table_name, count(*) AS n_rows FROM binary_response
UNION ALL SELECT 'MultipleChoiceResponse' AS table_name, count(*) AS n_rows FROM choice_response
