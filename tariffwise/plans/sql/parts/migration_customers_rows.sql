-- Rows of the Customers sheet of every migration workbook, one per month, district and class.
WITH sheet_header AS (
    SELECT path, cells AS header FROM migration_sheet_rows WHERE sheet = 'Customers' AND row_no = 3
),
sheet_body AS (
    SELECT r.path, r.row_no,
           list_filter(r.cells, lambda x, i: NOT coalesce(starts_with(h.header[i], '%'), false)) AS kept
    FROM migration_sheet_rows r LEFT JOIN sheet_header h USING (path)
    WHERE r.sheet = 'Customers' AND r.row_no > 3 AND r.cells[2] IS NOT NULL
),
blocks AS (
    SELECT * FROM (VALUES
        ('BANGOR HYDRO DISTRICT', 'SMALL', 1), ('BANGOR HYDRO DISTRICT', 'MEDIUM', 3),
        ('CENTRAL MAINE POWER CO.', 'SMALL', 9), ('CENTRAL MAINE POWER CO.', 'MEDIUM', 11),
        ('MAINE PUBLIC SERVICE', 'SMALL', 17), ('MAINE PUBLIC SERVICE', 'MEDIUM', 19)
    ) b(utility, customer_class, cell_at)
),
sheet_rows AS (
    SELECT b.path, b.row_no,
           CASE WHEN regexp_full_match(b.kept[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(try_strptime(b.kept[1], '%Y-%m-%d %H:%M:%S') AS DATE)
                WHEN regexp_full_match(b.kept[1], '[0-9]{1,7}')
                THEN CAST(DATE '1899-12-30' + CAST(b.kept[1] AS INTEGER) AS DATE) END AS date,
           CASE WHEN regexp_full_match(trim(b.kept[k.cell_at + 1]), '[+-]?[0-9]+(\.[0-9]+)?')
                THEN CAST(trim(b.kept[k.cell_at + 1]) AS DOUBLE) END AS cep_customers,
           CASE WHEN regexp_full_match(trim(b.kept[k.cell_at + 2]), '[+-]?[0-9]+(\.[0-9]+)?')
                THEN CAST(trim(b.kept[k.cell_at + 2]) AS DOUBLE) END AS total_customers,
           k.utility, k.customer_class
    FROM sheet_body b CROSS JOIN blocks k
)
