-- requires: migration_customers_rows
SELECT date, cep_customers, total_customers, utility, customer_class FROM sheet_rows
