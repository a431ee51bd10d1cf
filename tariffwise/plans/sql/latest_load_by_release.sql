-- requires: migration_load_rows
, releases AS (
    SELECT path, max(NULLIF(regexp_extract(cells[1], 'Released ([0-9]{4}-[0-9]{2})', 1), '')) AS release
    FROM migration_sheet_rows WHERE sheet = 'Load' AND row_no < 4 GROUP BY path
), tagged AS (
    SELECT s.*, r.release, CAST(date_trunc('month', s.date) AS DATE) AS month
    FROM sheet_rows s LEFT JOIN releases r USING (path) WHERE s.date IS NOT NULL
), best AS (
    SELECT utility, month, customer_class,
           arg_max(path, (release IS NOT NULL, coalesce(release, ''), path)) AS path
    FROM tagged GROUP BY 1, 2, 3
)
SELECT t.month, t.utility, t.customer_class, t.cep_load_mwh, t.total_class_load_mwh, t.release, t.path
FROM tagged t JOIN best b USING (utility, month, customer_class, path)
