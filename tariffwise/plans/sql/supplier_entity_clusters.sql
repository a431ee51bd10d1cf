WITH RECURSIVE named AS (
    SELECT DISTINCT utility_number,
           upper(trim(regexp_replace(regexp_replace(replace(utility_name, chr(160), ' '), '[.,]', '', 'g'),
                                     '\s+', ' ', 'g'))) AS name_key
    FROM retail_sales WHERE utility_number IS NOT NULL
), edges AS (
    SELECT DISTINCT a.utility_number AS src, b.utility_number AS dst
    FROM named a JOIN named b ON a.name_key = b.name_key
), reach(src, dst) AS (
    SELECT utility_number, utility_number FROM named
    UNION
    SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
)
SELECT r.src AS utility_number, min(r.dst) AS cluster_id,
       (SELECT count(DISTINCT n.name_key) FROM named n WHERE n.utility_number = r.src) AS names
FROM reach r GROUP BY r.src
