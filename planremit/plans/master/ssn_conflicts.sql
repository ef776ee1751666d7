-- Identity numbers with more than one birth date or first name.
WITH identities AS (
    SELECT mst_id, company_no, employee_no,
           translate(ssn, ' -', '') AS digits, lpad(digits, 9, '0') AS padded,
           if(regexp_full_match(digits, '[0-9]{1,9}') AND padded <> repeat(padded[1], 9),
              padded, NULL) AS number,
           if(birth_date >= 10000101, try_strptime(birth_date::VARCHAR, '%Y%m%d'), NULL) AS born,
           nullif(lower(trim(first_name, ' ')), '') AS given,
           nullif(lower(trim(last_name, ' ')), '') AS surname
    FROM employee_master
)
SELECT number AS ssn, count(*) AS record_count, count(DISTINCT company_no) AS company_count,
       count(DISTINCT born) AS birth_dates, count(DISTINCT given) AS first_names,
       min(mst_id) AS first_mst_id, max(mst_id) AS last_mst_id
FROM identities
WHERE number IS NOT NULL
GROUP BY number
HAVING birth_dates > 1 OR first_names > 1
