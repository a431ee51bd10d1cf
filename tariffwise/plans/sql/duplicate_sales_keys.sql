WITH whole_rows AS (
    SELECT year, utility_number, utility_name, part, service_type, data_type, state, ownership, ba_code,
           revenue, sales_kwh, customers, customer_type, source_file, loaded_at, count(*) AS copies
    FROM retail_sales GROUP BY ALL
)
SELECT year, utility_number, utility_name, state, customer_type, service_type, part,
       CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM whole_rows
GROUP BY year, utility_number, utility_name, state, customer_type, service_type, part
HAVING sum(copies) > 1
