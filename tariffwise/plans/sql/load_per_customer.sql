WITH l AS (
    SELECT utility, CAST(date_trunc('month', date) AS DATE) AS month, customer_class,
           sum(total_class_load_mwh) AS total_class_load_mwh
    FROM district_load WHERE date IS NOT NULL GROUP BY 1, 2, 3
), c AS (
    SELECT utility, CAST(date_trunc('month', date) AS DATE) AS month, customer_class,
           sum(total_customers) AS total_customers
    FROM district_customers WHERE date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT l.utility, l.month, l.customer_class, l.total_class_load_mwh, c.total_customers,
       l.total_class_load_mwh * 1000 / NULLIF(c.total_customers, 0) AS kwh_per_customer
FROM l JOIN c USING (utility, month, customer_class)
