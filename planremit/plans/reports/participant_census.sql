-- Every record of the reported companies, cleaned and in the provider's codes.
SELECT mst_id, employee_no, if(company_no = 1, 1, 2) AS location_code,
       if(regexp_full_match(digits, '[0-9]{1,9}') AND padded <> repeat(padded[1], 9), padded, NULL)
           AS ssn,
       trim(last_name, ' ') AS last_name,
       trim(first_name, ' ') AS first_name,
       trim(middle_name, ' ')[1] AS mi,
       trim(addr1, ' ') AS addr1,
       trim(addr2, ' ') AS addr2,
       trim(city, ' ') AS city,
       state,
       trim(zip, ' ') AS zip,
       CASE status_code WHEN 'A' THEN 'A' WHEN 'I' THEN 'T' END AS employee_status_code,
       coalesce(birth_date::VARCHAR, '') AS birth_date,
       coalesce(hire_date::VARCHAR, '') AS hire_date,
       coalesce(term_date::VARCHAR, '') AS term_date,
       coalesce(adj_hire_date::VARCHAR, '') AS adj_hire_date,
       if(dept_no = 47 OR trim(empl_type[1:4], ' ') LIKE '%P', 'N', 'Y') AS emp_eligibility
FROM (
    SELECT *, translate(ssn, ' -', '') AS digits, lpad(digits, 9, '0') AS padded
    FROM employee_master
)
WHERE company_no IN (1, 30)
