SELECT utility, month, customer_class, cep_customers, total_customers,
       cep_customers / NULLIF(total_customers, 0) AS cep_share
FROM (
    SELECT utility, CAST(date_trunc('month', date) AS DATE) AS month, customer_class,
           sum(cep_customers) AS cep_customers, sum(total_customers) AS total_customers
    FROM district_customers WHERE date IS NOT NULL GROUP BY 1, 2, 3
)
