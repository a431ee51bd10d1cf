SELECT year,
       count(*) AS row_count,
       count(*) FILTER (WHERE revenue IS NULL OR isnan(revenue)) AS null_revenue,
       count(*) FILTER (WHERE sales_kwh IS NULL OR isnan(sales_kwh)) AS null_sales_kwh,
       count(*) FILTER (WHERE customers IS NULL OR isnan(customers)) AS null_customers,
       count(*) FILTER (WHERE isnan(revenue)) AS nan_revenue,
       count(*) FILTER (WHERE ba_code IS NULL) AS null_ba_code,
       count(*) FILTER (WHERE utility_name IS NULL) AS null_utility_name,
       count(*) FILTER (WHERE sales_kwh = 0 AND revenue > 0 AND NOT isnan(revenue)) AS zero_sales_positive_revenue,
       count(*) FILTER (WHERE revenue < 0 AND NOT isnan(revenue)) AS negative_revenue
FROM retail_sales GROUP BY 1
