WITH c AS (
    SELECT *, count(*) OVER (PARTITION BY utility, start_date) AS same_key FROM rate_changes
)
SELECT start_date, utility, std_offer_rate, 'missing_field' AS rule FROM c WHERE start_date IS NULL OR utility IS NULL
UNION ALL
SELECT start_date, utility, std_offer_rate, 'missing_rate' FROM c WHERE std_offer_rate IS NULL
UNION ALL
SELECT start_date, utility, std_offer_rate, 'nonpositive_rate' FROM c WHERE std_offer_rate <= 0
UNION ALL
SELECT start_date, utility, std_offer_rate, 'padded_name' FROM c
WHERE utility <> regexp_replace(utility, '^\s+|\s+$', '', 'g')
UNION ALL
SELECT start_date, utility, std_offer_rate, 'same_date' FROM c
WHERE utility IS NOT NULL AND start_date IS NOT NULL AND same_key > 1
UNION ALL
SELECT start_date, utility, std_offer_rate, 'future_change' FROM c WHERE start_date > DATE '2025-06-30'
