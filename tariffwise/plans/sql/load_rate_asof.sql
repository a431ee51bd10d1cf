WITH points AS (
    SELECT utility, start_date, max(std_offer_rate) AS std_offer_rate
    FROM rate_changes WHERE utility IS NOT NULL AND start_date IS NOT NULL GROUP BY 1, 2
)
SELECT l.date, l.utility, l.customer_class, l.cep_load_mwh, p.std_offer_rate, p.start_date AS rate_start_date
FROM district_load l
ASOF LEFT JOIN points p ON l.utility = p.utility AND l.date >= p.start_date
WHERE l.date IS NOT NULL
