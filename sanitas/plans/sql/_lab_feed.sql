-- Shared CTEs: an independent statement of the feed rules (repair, header binding, verdicts, gate).
WITH rep AS (
  SELECT feed_file, line_no, regexp_replace(line, '^"+|["\r]+$', '', 'g') AS text FROM lab_lines
),
lay0 AS (
  SELECT feed_file, string_split(text, ',') AS names FROM rep WHERE line_no = 1
),
lay AS (
  SELECT feed_file, len(names) AS n_fields,
    coalesce(list_position(names, 'Case #'), 0) AS p0,
    coalesce(list_position(names, 'First'), 0) AS p1,
    coalesce(list_position(names, 'Surname'), 0) AS p2,
    coalesce(list_position(names, 'DOB'), 0) AS p3,
    coalesce(list_position(names, 'Gender'), 0) AS p4,
    coalesce(list_position(names, 'Mobile'), 0) AS p5,
    coalesce(list_position(names, 'Street'), 0) AS p6,
    coalesce(list_position(names, 'Suburb'), 0) AS p7,
    coalesce(list_position(names, 'Postcode'), 0) AS p8,
    coalesce(list_position(names, 'State'), 0) AS p9,
    coalesce(list_position(names, 'Collection date'), 0) AS p10,
    coalesce(list_position(names, 'Test date'), 0) AS p11,
    coalesce(list_position(names, 'Test type'), 0) AS p12,
    coalesce(list_position(names, 'Specimen type'), 0) AS p13,
    coalesce(list_position(names, 'Country_of_Birth'), 0) AS p14,
    coalesce(list_position(names, 'Date_Of_Arrival'), 0) AS p15,
    coalesce(list_position(names, 'CountryOfDeparture'), 0) AS p16,
    coalesce(list_position(names, 'Ct Values'), 0) AS p17,
    coalesce(list_position(names, 'Covid-19'), 0) AS p18,
    coalesce(list_position(names, 'RSV'), 0) AS p19,
    coalesce(list_position(names, 'Influenza A/B'), 0) AS p20
  FROM lay0
),
lay2 AS (SELECT *, CASE WHEN p0 = 0 THEN 'Case #' WHEN p1 = 0 THEN 'First' WHEN p2 = 0 THEN 'Surname' WHEN p3 = 0 THEN 'DOB' WHEN p4 = 0 THEN 'Gender' WHEN p5 = 0 THEN 'Mobile' WHEN p6 = 0 THEN 'Street' WHEN p7 = 0 THEN 'Suburb' WHEN p8 = 0 THEN 'Postcode' WHEN p9 = 0 THEN 'State' WHEN p10 = 0 THEN 'Collection date' WHEN p11 = 0 THEN 'Test date' WHEN p12 = 0 THEN 'Test type' WHEN p13 = 0 THEN 'Specimen type' WHEN p14 = 0 THEN 'Country_of_Birth' WHEN p15 = 0 THEN 'Date_Of_Arrival' WHEN p16 = 0 THEN 'CountryOfDeparture' WHEN p17 = 0 THEN 'Ct Values' WHEN p18 = 0 THEN 'Covid-19' WHEN p19 = 0 THEN 'RSV' WHEN p20 = 0 THEN 'Influenza A/B' END AS missing_column FROM lay),
dl AS (
  SELECT r.feed_file, r.line_no, string_split(r.text, ',') AS f, l.*
  FROM rep r JOIN lay2 l USING (feed_file) WHERE r.line_no > 1 AND r.text <> ''
),
cl AS (
  SELECT feed_file, line_no, missing_column IS NULL AS header_ok,
    len(f) = n_fields AS count_ok,
    CASE WHEN len(f) <> n_fields THEN 'bad_field_count'
         WHEN NOT (trim(f[p3]) ~ '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$' AND try_strptime(trim(f[p3]), '%d/%m/%Y') IS NOT NULL) THEN 'bad_date' WHEN NOT (trim(f[p10]) ~ '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$' AND try_strptime(trim(f[p10]), '%d/%m/%Y') IS NOT NULL) THEN 'bad_date'
         WHEN NOT (trim(f[p11]) ~ '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$' AND try_strptime(trim(f[p11]), '%d/%m/%Y') IS NOT NULL) THEN 'bad_date' END AS format_code,
    CASE WHEN len(f) <> n_fields THEN NULL
         WHEN NOT (trim(f[p3]) ~ '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$' AND try_strptime(trim(f[p3]), '%d/%m/%Y') IS NOT NULL) THEN 'DOB' WHEN NOT (trim(f[p10]) ~ '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$' AND try_strptime(trim(f[p10]), '%d/%m/%Y') IS NOT NULL) THEN 'Collection date'
         WHEN NOT (trim(f[p11]) ~ '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$' AND try_strptime(trim(f[p11]), '%d/%m/%Y') IS NOT NULL) THEN 'Test date' END AS format_column,
    CASE WHEN len(f) <> n_fields THEN NULL
         WHEN NOT (trim(f[p3]) ~ '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$' AND try_strptime(trim(f[p3]), '%d/%m/%Y') IS NOT NULL) THEN f[p3] WHEN NOT (trim(f[p10]) ~ '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$' AND try_strptime(trim(f[p10]), '%d/%m/%Y') IS NOT NULL) THEN f[p10]
         WHEN NOT (trim(f[p11]) ~ '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$' AND try_strptime(trim(f[p11]), '%d/%m/%Y') IS NOT NULL) THEN f[p11] END AS format_value,
    f[p17] AS ct,
    f[p0] AS case_number, f[p1] AS first, f[p2] AS surname,
    CAST(try_strptime(trim(f[p3]), '%d/%m/%Y') AS DATE) AS dob, f[p4] AS gender, f[p5] AS mobile,
    f[p6] AS street, f[p7] AS suburb, f[p8] AS postcode, f[p9] AS state,
    CAST(try_strptime(trim(f[p10]), '%d/%m/%Y') AS DATE) AS collection_date,
    CAST(try_strptime(trim(f[p11]), '%d/%m/%Y') AS DATE) AS testDate, f[p12] AS testType, f[p13] AS specimen_type,
    f[p18] AS flag_covid19, f[p19] AS flag_rsv, f[p20] AS "flag_influenzaAB"
  FROM dl
),
cl2 AS (
  SELECT *, CASE WHEN NOT count_ok OR NOT header_ok THEN NULL
                 WHEN NOT regexp_full_match(ct, '(?:(?:COVID-19|RSV|Flu A):\s*(?:N/A|[0-9]+)(?:;\s*(?:COVID-19|RSV|Flu A):\s*(?:N/A|[0-9]+))*)?') THEN 'ct_syntax'
                 WHEN len(regexp_extract_all(ct, 'COVID-19:')) > 1 OR len(regexp_extract_all(ct, 'RSV:')) > 1 OR len(regexp_extract_all(ct, 'Flu A:')) > 1 THEN 'ct_duplicate_key'
                 WHEN (regexp_extract(ct, '(?:^|;)\s*COVID-19:\s*([0-9]+)', 1) <> '' AND TRY_CAST(regexp_extract(ct, '(?:^|;)\s*COVID-19:\s*([0-9]+)', 1) AS BIGINT) IS NULL) OR (regexp_extract(ct, '(?:^|;)\s*RSV:\s*([0-9]+)', 1) <> '' AND TRY_CAST(regexp_extract(ct, '(?:^|;)\s*RSV:\s*([0-9]+)', 1) AS BIGINT) IS NULL) OR (regexp_extract(ct, '(?:^|;)\s*Flu A:\s*([0-9]+)', 1) <> '' AND TRY_CAST(regexp_extract(ct, '(?:^|;)\s*Flu A:\s*([0-9]+)', 1) AS BIGINT) IS NULL) THEN 'ct_overflow' END AS ct_code
  FROM cl
),
cl3 AS (
  SELECT *,
    CASE WHEN count_ok AND ct_code IS NULL AND regexp_extract(ct, '(?:^|;)\s*COVID-19:\s*(N/A|[0-9]+)', 1) NOT IN ('', 'N/A') THEN CAST(regexp_extract(ct, '(?:^|;)\s*COVID-19:\s*(N/A|[0-9]+)', 1) AS BIGINT) END AS covid19, CASE WHEN count_ok AND ct_code IS NULL AND regexp_extract(ct, '(?:^|;)\s*RSV:\s*(N/A|[0-9]+)', 1) NOT IN ('', 'N/A') THEN CAST(regexp_extract(ct, '(?:^|;)\s*RSV:\s*(N/A|[0-9]+)', 1) AS BIGINT) END AS rsv, CASE WHEN count_ok AND ct_code IS NULL AND regexp_extract(ct, '(?:^|;)\s*Flu A:\s*(N/A|[0-9]+)', 1) NOT IN ('', 'N/A') THEN CAST(regexp_extract(ct, '(?:^|;)\s*Flu A:\s*(N/A|[0-9]+)', 1) AS BIGINT) END AS influenzaAB
  FROM cl2
),
fv AS (
  SELECT l.feed_file, l.missing_column IS NULL AS header_ok, l.missing_column,
    CAST(count(c.line_no) AS BIGINT) AS data_lines,
    CAST(CASE WHEN l.missing_column IS NULL THEN count(c.format_code) ELSE 0 END AS BIGINT) AS format_errors,
    CAST(CASE WHEN l.missing_column IS NULL THEN count(c.ct_code) ELSE 0 END AS BIGINT) AS ct_errors
  FROM lay2 l LEFT JOIN cl3 c USING (feed_file) GROUP BY l.feed_file, l.missing_column
),
fv2 AS (SELECT *, header_ok AND format_errors = 0 AND ct_errors = 0 AS accepted FROM fv),
report AS (
  SELECT DISTINCT c.feed_file, case_number, first, surname, dob, gender, mobile, street, suburb, postcode, state,
    collection_date, testDate, testType, specimen_type, covid19, rsv, influenzaAB
  FROM cl3 c JOIN fv2 v USING (feed_file) WHERE v.accepted
),
results AS (
  SELECT case_number, first, surname, dob, gender, mobile, street, suburb, postcode, state,
    collection_date, testDate, testType, specimen_type, covid19, rsv, influenzaAB,
    CAST(count(*) AS BIGINT) AS n_files, min(feed_file) AS first_file
  FROM report GROUP BY ALL
)
