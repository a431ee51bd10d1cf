-- requires: migration_load_rows
SELECT date, cep_load_mwh, total_class_load_mwh, utility, customer_class FROM sheet_rows
