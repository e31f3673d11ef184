-- with: _survey_model
, picks AS (SELECT response AS optionId, count(*) AS picks FROM choice_response GROUP BY 1),
opt AS (
  SELECT o.optionId, o.questionId, CAST(coalesce(p.picks, 0) AS BIGINT) AS picks,
         EXISTS (SELECT 1 FROM mca k WHERE k.questionId = o.questionId AND k.optionId = o.optionId) AS is_key
  FROM choice_option o LEFT JOIN picks p ON p.optionId = o.optionId
)
SELECT optionId, questionId, picks,
       CASE WHEN sum(picks) OVER (PARTITION BY questionId) > 0
            THEN picks / sum(picks) OVER (PARTITION BY questionId) END AS share,
       is_key
FROM opt
