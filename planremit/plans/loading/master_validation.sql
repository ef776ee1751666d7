-- One row per employee record and broken rule.
WITH records AS (
    SELECT *, translate(ssn, ' -', '') AS digits, lpad(digits, 9, '0') AS padded,
           if(birth_date >= 10000101, try_strptime(birth_date::VARCHAR, '%Y%m%d'), NULL) AS born,
           if(hire_date >= 10000101, try_strptime(hire_date::VARCHAR, '%Y%m%d'), NULL) AS hired,
           if(term_date >= 10000101, try_strptime(term_date::VARCHAR, '%Y%m%d'), NULL) AS gone,
           count(*) OVER (PARTITION BY company_no, employee_no) AS copies
    FROM employee_master
), broken AS (
    SELECT *, 'ssn' AS rule_name FROM records
    WHERE (regexp_full_match(digits, '[0-9]{1,9}') AND padded <> repeat(padded[1], 9)) IS NOT TRUE
    UNION ALL SELECT *, 'name' FROM records
    WHERE (trim(last_name, ' ') <> '' AND trim(first_name, ' ') <> '') IS NOT TRUE
    UNION ALL SELECT *, 'address' FROM records
    WHERE (trim(addr1, ' ') <> '' AND trim(city, ' ') <> '' AND trim(state, ' ') <> '') IS NOT TRUE
    UNION ALL SELECT *, 'zip' FROM records
    WHERE regexp_full_match(zip, ' *[0-9]{5}(-[0-9]{4})? *') IS NOT TRUE
    UNION ALL SELECT *, 'status' FROM records WHERE (status_code IN ('A', 'I')) IS NOT TRUE
    UNION ALL SELECT *, 'birth_date' FROM records WHERE born IS NULL
    UNION ALL SELECT *, 'hire_date' FROM records WHERE hired IS NULL
    UNION ALL SELECT *, 'term_date' FROM records
    WHERE term_date <> 0 AND (gone IS NULL OR gone < hired)
    UNION ALL SELECT *, 'employee_no' FROM records WHERE employee_no <= 0
    UNION ALL SELECT *, 'repeated_employee' FROM records WHERE copies > 1
)
SELECT mst_id, rule_name, company_no, employee_no FROM broken
