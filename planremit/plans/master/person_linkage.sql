-- The smallest record that each record reaches by following links, and that person's hours.
WITH RECURSIVE identities AS (
    SELECT mst_id, company_no, employee_no,
           translate(ssn, ' -', '') AS digits, lpad(digits, 9, '0') AS padded,
           if(regexp_full_match(digits, '[0-9]{1,9}') AND padded <> repeat(padded[1], 9),
              padded, NULL) AS number,
           if(birth_date >= 10000101, try_strptime(birth_date::VARCHAR, '%Y%m%d'), NULL) AS born,
           nullif(lower(trim(first_name, ' ')), '') AS given,
           nullif(lower(trim(last_name, ' ')), '') AS surname
    FROM employee_master
), links AS MATERIALIZED (
    SELECT a.mst_id AS here, b.mst_id AS there FROM identities a JOIN identities b USING (number)
    UNION
    SELECT a.mst_id, b.mst_id FROM identities a JOIN identities b USING (born, given, surname)
), reached(mst_id, here) AS (
    SELECT mst_id, mst_id FROM identities
    UNION
    SELECT mst_id, there FROM reached JOIN links USING (here)
), people AS (
    SELECT mst_id, company_no, employee_no, min(here) AS person_id
    FROM reached JOIN identities USING (mst_id)
    GROUP BY ALL
), worked AS (
    SELECT person_id, sum(reg_hours + ovt_hours + oth_hours) AS hours
    FROM (SELECT DISTINCT person_id, company_no, employee_no FROM people)
    JOIN pay_history USING (company_no, employee_no)
    GROUP BY ALL
)
SELECT mst_id, person_id, count(*) OVER (PARTITION BY person_id) AS record_count,
       coalesce(hours, 0)::DECIMAL(18, 2) AS person_hours
FROM people LEFT JOIN worked USING (person_id)
