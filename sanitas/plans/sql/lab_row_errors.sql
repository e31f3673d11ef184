-- with: _lab_feed
SELECT c.feed_file, c.line_no, c.format_code, c.ct_code FROM cl3 c JOIN fv2 v USING (feed_file)
WHERE v.header_ok AND (c.format_code IS NOT NULL OR c.ct_code IS NOT NULL)
UNION ALL SELECT feed_file, 1, 'missing_column', NULL FROM fv2 WHERE NOT header_ok
