-- Violations of every declared constraint of the survey model.
SELECT 'Survey' AS table_name, 'nn:Survey.name' AS constraint_name, count(*) FILTER (WHERE name IS NULL) AS n_violations FROM survey
UNION ALL SELECT 'Question' AS table_name, 'nn:Question.surveyId' AS constraint_name, count(*) FILTER (WHERE surveyId IS NULL) AS n_violations FROM question
UNION ALL SELECT 'Question' AS table_name, 'nn:Question.questionText' AS constraint_name, count(*) FILTER (WHERE questionText IS NULL) AS n_violations FROM question
UNION ALL SELECT 'FreeFormQuestion' AS table_name, 'nn:FreeFormQuestion.answer' AS constraint_name, count(*) FILTER (WHERE answer IS NULL) AS n_violations FROM (SELECT id AS questionId, freeFormAnswer AS answer FROM question WHERE freeFormAnswer IS NOT NULL)
UNION ALL SELECT 'BinaryQuestion' AS table_name, 'nn:BinaryQuestion.answer' AS constraint_name, count(*) FILTER (WHERE answer IS NULL) AS n_violations FROM (SELECT id AS questionId, binaryAnswer AS answer FROM question WHERE binaryAnswer IS NOT NULL)
UNION ALL SELECT 'MultipleChoiceOption' AS table_name, 'nn:MultipleChoiceOption.questionId' AS constraint_name, count(*) FILTER (WHERE questionId IS NULL) AS n_violations FROM choice_option
UNION ALL SELECT 'MultipleChoiceOption' AS table_name, 'nn:MultipleChoiceOption.optionText' AS constraint_name, count(*) FILTER (WHERE optionText IS NULL) AS n_violations FROM choice_option
UNION ALL SELECT 'MultipleChoiceAnswer' AS table_name, 'nn:MultipleChoiceAnswer.optionId' AS constraint_name, count(*) FILTER (WHERE optionId IS NULL) AS n_violations FROM (SELECT id AS questionId, correctOptionId AS optionId FROM question WHERE correctOptionId IS NOT NULL)
UNION ALL SELECT 'SurveyResponse' AS table_name, 'nn:SurveyResponse.surveyId' AS constraint_name, count(*) FILTER (WHERE surveyId IS NULL) AS n_violations FROM survey_response
UNION ALL SELECT 'SurveyResponse' AS table_name, 'nn:SurveyResponse.userName' AS constraint_name, count(*) FILTER (WHERE userName IS NULL) AS n_violations FROM survey_response
UNION ALL SELECT 'SurveyResponse' AS table_name, 'nn:SurveyResponse.userEMail' AS constraint_name, count(*) FILTER (WHERE userEMail IS NULL) AS n_violations FROM survey_response
UNION ALL SELECT 'FreeFormResponse' AS table_name, 'nn:FreeFormResponse.surveyResponseId' AS constraint_name, count(*) FILTER (WHERE surveyResponseId IS NULL) AS n_violations FROM text_response
UNION ALL SELECT 'FreeFormResponse' AS table_name, 'nn:FreeFormResponse.questionId' AS constraint_name, count(*) FILTER (WHERE questionId IS NULL) AS n_violations FROM text_response
UNION ALL SELECT 'FreeFormResponse' AS table_name, 'nn:FreeFormResponse.response' AS constraint_name, count(*) FILTER (WHERE response IS NULL) AS n_violations FROM text_response
UNION ALL SELECT 'BinaryResponse' AS table_name, 'nn:BinaryResponse.surveyResponseId' AS constraint_name, count(*) FILTER (WHERE surveyResponseId IS NULL) AS n_violations FROM binary_response
UNION ALL SELECT 'BinaryResponse' AS table_name, 'nn:BinaryResponse.questionId' AS constraint_name, count(*) FILTER (WHERE questionId IS NULL) AS n_violations FROM binary_response
UNION ALL SELECT 'BinaryResponse' AS table_name, 'nn:BinaryResponse.response' AS constraint_name, count(*) FILTER (WHERE response IS NULL) AS n_violations FROM binary_response
UNION ALL SELECT 'MultipleChoiceResponse' AS table_name, 'nn:MultipleChoiceResponse.surveyResponseId' AS constraint_name, count(*) FILTER (WHERE surveyResponseId IS NULL) AS n_violations FROM choice_response
UNION ALL SELECT 'MultipleChoiceResponse' AS table_name, 'nn:MultipleChoiceResponse.response' AS constraint_name, count(*) FILTER (WHERE response IS NULL) AS n_violations FROM choice_response
UNION ALL SELECT 'Survey', 'pk:Survey(id)', (SELECT coalesce(sum(n), 0) FROM (SELECT id, count(*) AS n FROM survey GROUP BY ALL) WHERE id IS NULL OR n > 1)
UNION ALL SELECT 'Question', 'pk:Question(id)', (SELECT coalesce(sum(n), 0) FROM (SELECT id, count(*) AS n FROM question GROUP BY ALL) WHERE id IS NULL OR n > 1)
UNION ALL SELECT 'FreeFormQuestion', 'pk:FreeFormQuestion(questionId)', (SELECT coalesce(sum(n), 0) FROM (SELECT questionId, count(*) AS n FROM (SELECT id AS questionId, freeFormAnswer AS answer FROM question WHERE freeFormAnswer IS NOT NULL) GROUP BY ALL) WHERE questionId IS NULL OR n > 1)
UNION ALL SELECT 'BinaryQuestion', 'pk:BinaryQuestion(questionId)', (SELECT coalesce(sum(n), 0) FROM (SELECT questionId, count(*) AS n FROM (SELECT id AS questionId, binaryAnswer AS answer FROM question WHERE binaryAnswer IS NOT NULL) GROUP BY ALL) WHERE questionId IS NULL OR n > 1)
UNION ALL SELECT 'MultipleChoiceOption', 'pk:MultipleChoiceOption(optionId)', (SELECT coalesce(sum(n), 0) FROM (SELECT optionId, count(*) AS n FROM choice_option GROUP BY ALL) WHERE optionId IS NULL OR n > 1)
UNION ALL SELECT 'MultipleChoiceAnswer', 'pk:MultipleChoiceAnswer(questionId)', (SELECT coalesce(sum(n), 0) FROM (SELECT questionId, count(*) AS n FROM (SELECT id AS questionId, correctOptionId AS optionId FROM question WHERE correctOptionId IS NOT NULL) GROUP BY ALL) WHERE questionId IS NULL OR n > 1)
UNION ALL SELECT 'SurveyResponse', 'pk:SurveyResponse(id)', (SELECT coalesce(sum(n), 0) FROM (SELECT id, count(*) AS n FROM survey_response GROUP BY ALL) WHERE id IS NULL OR n > 1)
UNION ALL SELECT 'FreeFormResponse', 'pk:FreeFormResponse(surveyResponseId,questionId)', (SELECT coalesce(sum(n), 0) FROM (SELECT surveyResponseId, questionId, count(*) AS n FROM text_response GROUP BY ALL) WHERE surveyResponseId IS NULL OR questionId IS NULL OR n > 1)
UNION ALL SELECT 'BinaryResponse', 'pk:BinaryResponse(surveyResponseId,questionId)', (SELECT coalesce(sum(n), 0) FROM (SELECT surveyResponseId, questionId, count(*) AS n FROM binary_response GROUP BY ALL) WHERE surveyResponseId IS NULL OR questionId IS NULL OR n > 1)
UNION ALL SELECT 'MultipleChoiceResponse', 'pk:MultipleChoiceResponse(surveyResponseId,response)', (SELECT coalesce(sum(n), 0) FROM (SELECT surveyResponseId, response, count(*) AS n FROM choice_response GROUP BY ALL) WHERE surveyResponseId IS NULL OR response IS NULL OR n > 1)
UNION ALL SELECT 'Question', 'fk:Question(surveyId)->Survey(id)', (SELECT count(*) FROM question c WHERE c.surveyId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM survey p WHERE p.id = c.surveyId))
UNION ALL SELECT 'FreeFormQuestion', 'fk:FreeFormQuestion(questionId)->Question(id)', (SELECT count(*) FROM (SELECT id AS questionId, freeFormAnswer AS answer FROM question WHERE freeFormAnswer IS NOT NULL) c WHERE c.questionId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM question p WHERE p.id = c.questionId))
UNION ALL SELECT 'BinaryQuestion', 'fk:BinaryQuestion(questionId)->Question(id)', (SELECT count(*) FROM (SELECT id AS questionId, binaryAnswer AS answer FROM question WHERE binaryAnswer IS NOT NULL) c WHERE c.questionId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM question p WHERE p.id = c.questionId))
UNION ALL SELECT 'MultipleChoiceOption', 'fk:MultipleChoiceOption(questionId)->Question(id)', (SELECT count(*) FROM choice_option c WHERE c.questionId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM question p WHERE p.id = c.questionId))
UNION ALL SELECT 'MultipleChoiceAnswer', 'fk:MultipleChoiceAnswer(questionId,optionId)->MultipleChoiceOption(questionId,optionId)', (SELECT count(*) FROM (SELECT id AS questionId, correctOptionId AS optionId FROM question WHERE correctOptionId IS NOT NULL) c WHERE c.questionId IS NOT NULL AND c.optionId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM choice_option p WHERE p.questionId = c.questionId AND p.optionId = c.optionId))
UNION ALL SELECT 'SurveyResponse', 'fk:SurveyResponse(surveyId)->Survey(id)', (SELECT count(*) FROM survey_response c WHERE c.surveyId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM survey p WHERE p.id = c.surveyId))
UNION ALL SELECT 'FreeFormResponse', 'fk:FreeFormResponse(surveyResponseId)->SurveyResponse(id)', (SELECT count(*) FROM text_response c WHERE c.surveyResponseId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM survey_response p WHERE p.id = c.surveyResponseId))
UNION ALL SELECT 'FreeFormResponse', 'fk:FreeFormResponse(questionId)->FreeFormQuestion(questionId)', (SELECT count(*) FROM text_response c WHERE c.questionId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT id AS questionId, freeFormAnswer AS answer FROM question WHERE freeFormAnswer IS NOT NULL) p WHERE p.questionId = c.questionId))
UNION ALL SELECT 'BinaryResponse', 'fk:BinaryResponse(surveyResponseId)->SurveyResponse(id)', (SELECT count(*) FROM binary_response c WHERE c.surveyResponseId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM survey_response p WHERE p.id = c.surveyResponseId))
UNION ALL SELECT 'BinaryResponse', 'fk:BinaryResponse(questionId)->BinaryQuestion(questionId)', (SELECT count(*) FROM binary_response c WHERE c.questionId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT id AS questionId, binaryAnswer AS answer FROM question WHERE binaryAnswer IS NOT NULL) p WHERE p.questionId = c.questionId))
UNION ALL SELECT 'MultipleChoiceResponse', 'fk:MultipleChoiceResponse(surveyResponseId)->SurveyResponse(id)', (SELECT count(*) FROM choice_response c WHERE c.surveyResponseId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM survey_response p WHERE p.id = c.surveyResponseId))
UNION ALL SELECT 'MultipleChoiceResponse', 'fk:MultipleChoiceResponse(response)->MultipleChoiceOption(optionId)', (SELECT count(*) FROM choice_response c WHERE c.response IS NOT NULL AND NOT EXISTS (SELECT 1 FROM choice_option p WHERE p.optionId = c.response))
