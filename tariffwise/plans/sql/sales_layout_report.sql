WITH r AS (
    SELECT path, sheet_no, row_no, cells,
           CAST(NULLIF(regexp_extract(regexp_extract(path, '[^/]*$', 0), 'Sales_Ult_Cust_([0-9]{4})', 1), '') AS INTEGER)
               AS file_year,
           CASE WHEN regexp_full_match(cells[1], '[0-9]+(\.0+)?')
                THEN CAST(regexp_extract(cells[1], '^[0-9]+', 0) AS BIGINT) END AS row_year
    FROM sales_sheet_rows
)
SELECT path,
       any_value(file_year) AS file_year,
       CASE WHEN any_value(file_year) = 2012 THEN 'no_ba_code'
            WHEN any_value(file_year) = 2019 THEN 'short_form' ELSE 'standard' END AS layout,
       CAST(max(CASE WHEN sheet_no = 0 AND row_no = 2 THEN len(cells) END) AS INTEGER) AS header_width,
       count(*) FILTER (WHERE sheet_no = 0 AND row_no >= 3 AND row_year IS NOT NULL) AS data_rows,
       count(*) FILTER (WHERE sheet_no = 0 AND row_no >= 3 AND row_year IS NULL) AS dropped_rows,
       coalesce(bool_or(sheet_no = 0 AND row_no >= 3 AND row_year IS NOT NULL AND row_year <> file_year), false)
           AS year_mismatch
FROM r GROUP BY path
