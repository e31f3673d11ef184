-- with: _lab_feed
SELECT c.feed_file, c.line_no, 1 AS stage, c.format_column AS column, c.format_value AS value, c.format_code AS code
FROM cl3 c JOIN fv2 v USING (feed_file) WHERE v.header_ok AND NOT v.accepted AND v.format_errors > 0 AND c.format_code IS NOT NULL
UNION ALL
SELECT c.feed_file, c.line_no, 2, 'Ct Values', c.ct, c.ct_code
FROM cl3 c JOIN fv2 v USING (feed_file) WHERE v.header_ok AND NOT v.accepted AND v.format_errors = 0 AND c.ct_code IS NOT NULL
UNION ALL SELECT feed_file, 1, 1, missing_column, NULL, 'missing_column' FROM fv2 WHERE NOT header_ok
