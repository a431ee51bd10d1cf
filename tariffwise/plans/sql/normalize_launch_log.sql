WITH lookup AS (
    SELECT vehicle_name, trim(arg_max_null(family, line_no), E' \t\n\r') AS family
    FROM vehicle_families GROUP BY vehicle_name
), dated AS (
    SELECT l.*,
           CASE WHEN regexp_full_match(substr(launch_date, 1, 11), '[0-9]{4} [A-Za-z]{3} [ 0-9][0-9]')
                THEN CAST(try_strptime(regexp_replace(substr(launch_date, 1, 11), ' +', ' ', 'g'), '%Y %b %d') AS DATE)
           END AS date
    FROM launch_log l
)
SELECT d.log_id, d.date,
       CASE d.state_code WHEN 'US' THEN 'United States' WHEN 'SU' THEN 'Soviet Union'
                         WHEN 'RU' THEN 'Russia' WHEN 'CN' THEN 'China' ELSE 'Other' END AS state,
       d.state_code AS state_id,
       CASE WHEN k.family IN ('Falcon9', 'R-7', 'R-14', 'Thor', 'DF5', 'R-36', 'Proton', 'Titan', 'Zenit', 'Atlas')
            THEN k.family ELSE 'Other' END AS family
FROM dated d LEFT JOIN lookup k USING (vehicle_name)
WHERE d.date IS NOT NULL
