WITH c AS (
    SELECT *, count(*) OVER (PARTITION BY utility, customer_class, date_trunc('month', date)) AS same_month
    FROM district_load
)
SELECT date, utility, customer_class, cep_load_mwh, total_class_load_mwh, 'missing_date' AS rule FROM c WHERE date IS NULL
UNION ALL
SELECT date, utility, customer_class, cep_load_mwh, total_class_load_mwh, 'missing_value' FROM c
WHERE cep_load_mwh IS NULL OR total_class_load_mwh IS NULL
UNION ALL
SELECT date, utility, customer_class, cep_load_mwh, total_class_load_mwh, 'negative_value' FROM c
WHERE cep_load_mwh < 0 OR total_class_load_mwh < 0
UNION ALL
SELECT date, utility, customer_class, cep_load_mwh, total_class_load_mwh, 'competitive_above_total' FROM c
WHERE cep_load_mwh > total_class_load_mwh
UNION ALL
SELECT date, utility, customer_class, cep_load_mwh, total_class_load_mwh, 'repeated_month' FROM c
WHERE date IS NOT NULL AND same_month > 1
