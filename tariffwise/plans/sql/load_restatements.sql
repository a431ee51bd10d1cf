-- requires: migration_load_rows
SELECT utility, CAST(date_trunc('month', date) AS DATE) AS month, customer_class,
       count(DISTINCT path) AS releases, min(cep_load_mwh) AS min_cep, max(cep_load_mwh) AS max_cep,
       max(cep_load_mwh) - min(cep_load_mwh) AS spread
FROM sheet_rows WHERE date IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT path) >= 2
