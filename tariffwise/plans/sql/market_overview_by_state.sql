SELECT year, state, customer_type, row_count, revenue, sales_kwh, customers,
       revenue / NULLIF(sales_kwh, 0) AS avg_rate
FROM (
    SELECT year, state, customer_type, count(*) AS row_count,
           sum(CASE WHEN isnan(revenue) THEN NULL ELSE revenue END) AS revenue,
           sum(CASE WHEN isnan(sales_kwh) THEN NULL ELSE sales_kwh END) AS sales_kwh,
           sum(CASE WHEN isnan(customers) THEN NULL ELSE customers END) AS customers
    FROM retail_sales GROUP BY 1, 2, 3
)
