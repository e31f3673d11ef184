-- with: _lab_feed
, lastseen AS (
  SELECT c.feed_file, case_number, first, surname, dob, gender, mobile, street, suburb, postcode, state,
    collection_date, testDate, testType, specimen_type, covid19, rsv, influenzaAB, max(line_no) AS last_line_no
  FROM cl3 c JOIN fv2 v USING (feed_file) WHERE v.accepted GROUP BY ALL
),
ordered AS (SELECT *, row_number() OVER (PARTITION BY feed_file ORDER BY last_line_no DESC) AS position FROM lastseen),
txt AS (
  SELECT feed_file, position,
    [case_number, first, surname, strftime(dob, '%Y-%m-%d'), gender, mobile, street, suburb, postcode, state,
     strftime(collection_date, '%Y-%m-%d'), strftime(testDate, '%Y-%m-%d'), testType, specimen_type,
     CAST(covid19 AS VARCHAR), CAST(rsv AS VARCHAR), CAST(influenzaAB AS VARCHAR)] AS vals
  FROM ordered
)
SELECT feed_file, CAST(1 AS BIGINT) AS line_no,
  'case_number,first,surname,dob,gender,mobile,street,suburb,postcode,state,collection_date,testDate,testType,specimen_type,covid19,rsv,influenzaAB' AS text
FROM fv2 WHERE accepted
UNION ALL
SELECT feed_file, position + 1, array_to_string(list_transform(vals, lambda x:
  CASE WHEN x IS NULL OR x = '' THEN ''
       WHEN regexp_matches(x, '[,"\r\n]') THEN '"' || replace(x, '"', '""') || '"'
       ELSE x END), ',')
FROM txt
