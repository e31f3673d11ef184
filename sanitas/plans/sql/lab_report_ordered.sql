-- with: _lab_feed
, lastseen AS (
  SELECT c.feed_file, case_number, first, surname, dob, gender, mobile, street, suburb, postcode, state,
    collection_date, testDate, testType, specimen_type, covid19, rsv, influenzaAB, max(line_no) AS last_line_no
  FROM cl3 c JOIN fv2 v USING (feed_file) WHERE v.accepted GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY feed_file ORDER BY last_line_no DESC) AS position FROM lastseen
