-- requires: sales_sheet_parse
, slots AS (
    SELECT * FROM (VALUES
        (0, 'RESIDENTIAL', 'revenue'), (1, 'RESIDENTIAL', 'sales'), (2, 'RESIDENTIAL', 'customers'),
        (3, 'COMMERCIAL', 'revenue'), (4, 'COMMERCIAL', 'sales'), (5, 'COMMERCIAL', 'customers'),
        (6, 'INDUSTRIAL', 'revenue'), (7, 'INDUSTRIAL', 'sales'), (8, 'INDUSTRIAL', 'customers')
    ) s(i, tier, measure)
), cells AS (
    SELECT k.path, k.row_no, k.first_measure + s.i AS cell_at, s.tier, s.measure,
           k.cells18[k.first_measure + s.i + 1] AS value,
           CASE WHEN k.file_year = 2019 AND k.short_form_at IS NOT NULL THEN k.short_form_at - 1 END AS dropped_at
    FROM kept k CROSS JOIN slots s
)
SELECT path, row_no,
       CAST(CASE WHEN dropped_at IS NOT NULL AND cell_at >= dropped_at THEN cell_at + 1 ELSE cell_at END AS INTEGER) AS position,
       tier, measure, value
FROM cells
WHERE value IS NOT NULL AND trim(value) <> ''
  AND NOT regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?')
