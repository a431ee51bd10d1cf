SELECT utility, year, customer_class, cep_load_mwh, total_class_load_mwh,
       cep_load_mwh / NULLIF(total_class_load_mwh, 0) AS cep_share
FROM (
    SELECT utility, CAST(year(date) AS INTEGER) AS year, customer_class,
           sum(cep_load_mwh) AS cep_load_mwh, sum(total_class_load_mwh) AS total_class_load_mwh
    FROM district_load WHERE date IS NOT NULL GROUP BY 1, 2, 3
)
