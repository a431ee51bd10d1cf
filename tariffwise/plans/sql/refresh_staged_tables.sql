-- requires: sales_sheet_parse
-- include: migration_load_rows
SELECT 'eia_df' AS table_name, count(*) * 3 AS row_count FROM kept
UNION ALL SELECT 'customers_df', (SELECT count(*) * 6 FROM migration_sheet_rows r
                                  WHERE r.sheet = 'Customers' AND r.row_no > 3 AND r.cells[2] IS NOT NULL)
UNION ALL SELECT 'load_df', count(*) FROM sheet_rows
UNION ALL SELECT 'standard_offer_df', (SELECT count(*) FROM rate_changes)
