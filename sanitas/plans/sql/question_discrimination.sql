WITH marks AS (
  SELECT r.surveyResponseId, r.questionId, coalesce(r.response = q.freeFormAnswer, false)::INT AS mark
  FROM text_response r JOIN question q ON q.id = r.questionId WHERE q.freeFormAnswer IS NOT NULL
  UNION ALL
  SELECT r.surveyResponseId, r.questionId, coalesce(r.response = q.binaryAnswer, false)::INT
  FROM binary_response r JOIN question q ON q.id = r.questionId WHERE q.binaryAnswer IS NOT NULL
  UNION ALL
  SELECT r.surveyResponseId, o.questionId, (r.response = q.correctOptionId)::INT
  FROM choice_response r JOIN choice_option o ON o.optionId = r.response JOIN question q ON q.id = o.questionId
  WHERE q.correctOptionId IS NOT NULL
),
totals AS (SELECT surveyResponseId, count(*) AS n, sum(mark) AS correct FROM marks GROUP BY 1),
scored AS (
  SELECT questionId, mark, (correct - mark)::DOUBLE / (n - 1) AS rest
  FROM marks JOIN totals USING (surveyResponseId) WHERE n > 1
)
SELECT questionId, count(*) AS marks, avg(mark) AS correct_rate,
  CASE WHEN min(mark) < max(mark) AND min(rest) < max(rest) THEN round(corr(mark, rest), 6) END AS discrimination
FROM scored GROUP BY 1
