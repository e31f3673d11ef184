-- with: _survey_model
, j AS (SELECT r.questionId, r.response, q.answer FROM text_response r JOIN ffq q ON q.questionId = r.questionId)
SELECT questionId, CAST(count(*) AS BIGINT) AS answers,
       CAST(count(*) FILTER (WHERE response = answer) AS BIGINT) AS exact_matches,
       CAST(count(*) FILTER (WHERE response <> answer AND
            lower(trim(nfc_normalize(response))) = lower(trim(nfc_normalize(answer)))) AS BIGINT) AS near_misses
FROM j GROUP BY questionId HAVING near_misses > 0
