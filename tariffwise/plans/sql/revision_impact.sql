WITH rows AS (
    SELECT DISTINCT * FROM retail_sales
), marked AS (
    SELECT *,
           min(loaded_at) OVER k AS first_load,
           max(loaded_at) OVER k AS last_load
    FROM rows
    WINDOW k AS (PARTITION BY year, utility_number, utility_name, state, customer_type, service_type, part)
), per_key AS (
    SELECT year, utility_number, utility_name, state, customer_type, service_type, part,
           sum(CASE WHEN loaded_at = first_load AND NOT isnan(revenue) THEN revenue END) AS before,
           sum(CASE WHEN loaded_at = last_load AND NOT isnan(revenue) THEN revenue END) AS after
    FROM marked WHERE first_load <> last_load
    GROUP BY year, utility_number, utility_name, state, customer_type, service_type, part
)
SELECT year, count(*) AS revised_keys, sum(before) AS revenue_before, sum(after) AS revenue_after
FROM per_key GROUP BY year
