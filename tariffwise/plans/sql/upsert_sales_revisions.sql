SELECT DISTINCT year, utility_number, utility_name, part, service_type, data_type, state, ownership, ba_code,
       revenue, sales_kwh, customers, customer_type, source_file, loaded_at
FROM retail_sales
QUALIFY loaded_at = max(loaded_at) OVER (
    PARTITION BY year, utility_number, utility_name, state, customer_type, service_type, part)
