-- Data rows of the first sales sheet after the layout change, shared by the sales staging queries.
WITH header AS (
    SELECT path, list_position(cells, 'Short Form') AS short_form_at
    FROM sales_sheet_rows WHERE sheet_no = 0 AND row_no = 2
),
body AS (
    SELECT r.path, r.row_no, r.cells, h.short_form_at,
           CAST(NULLIF(regexp_extract(regexp_extract(r.path, '[^/]*$', 0), 'Sales_Ult_Cust_([0-9]{4})', 1), '') AS INTEGER)
               AS file_year
    FROM sales_sheet_rows r LEFT JOIN header h USING (path)
    WHERE r.sheet_no = 0 AND r.row_no >= 3
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(cells[1], '[0-9]+(\.0+)?')
                THEN CAST(regexp_extract(cells[1], '^[0-9]+', 0) AS BIGINT) END AS row_year,
           CASE WHEN file_year = 2019 AND short_form_at IS NOT NULL
                THEN list_concat(cells[1:short_form_at - 1], cells[short_form_at + 1:])
                ELSE cells END AS cells18,
           CASE WHEN file_year = 2012 THEN 8 ELSE 9 END AS first_measure
    FROM body
),
kept AS (SELECT * FROM parsed WHERE row_year IS NOT NULL)
