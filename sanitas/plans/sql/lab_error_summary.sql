-- with: _lab_feed
, e AS (
  SELECT c.feed_file, 'format' AS kind, c.format_code AS code, c.line_no, c.format_column AS col, c.format_value AS val
  FROM cl3 c JOIN fv2 v USING (feed_file) WHERE v.header_ok AND c.format_code IS NOT NULL
  UNION ALL
  SELECT c.feed_file, 'ct', c.ct_code, c.line_no, 'Ct Values', c.ct
  FROM cl3 c JOIN fv2 v USING (feed_file) WHERE v.header_ok AND c.ct_code IS NOT NULL
  UNION ALL
  SELECT feed_file, 'format', 'missing_column', 1, missing_column, NULL FROM fv2 WHERE NOT header_ok
)
SELECT feed_file, kind, code, count(*) AS lines, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       arg_min(col, line_no) AS first_column, arg_min(val, line_no) AS first_value
FROM e GROUP BY 1, 2, 3
