-- with: _lab_feed
SELECT c.feed_file, c.line_no, c.covid19, c.rsv, c.influenzaAB, c.ct_code
FROM cl3 c JOIN fv2 v USING (feed_file) WHERE v.header_ok AND c.count_ok
