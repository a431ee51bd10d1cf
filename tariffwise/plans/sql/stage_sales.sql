-- requires: sales_sheet_parse
, tiers AS (
    SELECT * FROM (VALUES (0, 'RESIDENTIAL'), (1, 'COMMERCIAL'), (2, 'INDUSTRIAL')) t(t, customer_type)
)
SELECT
    k.row_year AS year,
    CASE WHEN regexp_full_match(trim(k.cells18[2]), '[0-9]+(\.0+)?')
         THEN CAST(regexp_extract(trim(k.cells18[2]), '^[0-9]+', 0) AS BIGINT) END AS utility_number,
    k.cells18[3] AS utility_name,
    k.cells18[4] AS part,
    k.cells18[5] AS service_type,
    k.cells18[6] AS data_type,
    k.cells18[7] AS state,
    k.cells18[8] AS ownership,
    CASE WHEN k.file_year = 2012 THEN NULL ELSE k.cells18[9] END AS ba_code,
    CASE WHEN regexp_full_match(trim(k.cells18[k.first_measure + 3 * t.t + 1]), '[+-]?[0-9]+(\.[0-9]+)?')
         THEN CAST(trim(k.cells18[k.first_measure + 3 * t.t + 1]) AS DOUBLE) * 1000 END AS revenue,
    CASE WHEN regexp_full_match(trim(k.cells18[k.first_measure + 3 * t.t + 2]), '[+-]?[0-9]+(\.[0-9]+)?')
         THEN CAST(trim(k.cells18[k.first_measure + 3 * t.t + 2]) AS DOUBLE) * 1000 END AS sales_kwh,
    CASE WHEN regexp_full_match(trim(k.cells18[k.first_measure + 3 * t.t + 3]), '[+-]?[0-9]+(\.[0-9]+)?')
         THEN CAST(trim(k.cells18[k.first_measure + 3 * t.t + 3]) AS DOUBLE) END AS customers,
    t.customer_type,
    k.path AS source_file
FROM kept k CROSS JOIN tiers t
