-- with: _survey_model
SELECT questionId, kind, CAST(count(*) AS BIGINT) AS answers, CAST(sum(is_correct) AS BIGINT) AS correct,
       sum(is_correct) / count(*) AS correct_rate
FROM marks WHERE questionId IS NOT NULL GROUP BY questionId, kind
