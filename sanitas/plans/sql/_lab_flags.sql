-- with: _lab_feed
, flagged AS (
  SELECT * FROM (
    SELECT c.*, row_number() OVER (PARTITION BY case_number, first, surname, dob, gender, mobile, street, suburb,
      postcode, state, collection_date, testDate, testType, specimen_type, covid19, rsv, influenzaAB
      ORDER BY c.feed_file DESC, line_no DESC, flag_covid19 DESC NULLS LAST, flag_rsv DESC NULLS LAST,
        "flag_influenzaAB" DESC NULLS LAST) AS rn
    FROM cl3 c JOIN fv2 v USING (feed_file) WHERE v.accepted) WHERE rn = 1
),
flags AS (
  SELECT postcode, state, collection_date, 'covid19' AS pathogen, flag_covid19 AS flag FROM flagged
  UNION ALL SELECT postcode, state, collection_date, 'rsv', flag_rsv FROM flagged
  UNION ALL SELECT postcode, state, collection_date, 'influenzaAB', "flag_influenzaAB" FROM flagged
)
