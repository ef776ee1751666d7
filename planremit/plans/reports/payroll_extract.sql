-- Every combination of record, check and plan deduction in the year to 2021-08-14.
SELECT m.mst_id,
       if(m.employee_no > 0, 'INGWIN8', NULL) AS record_type,
       if(m.employee_no > 0, 771202, NULL) AS employer_id,
       if(m.employee_no > 0, 7, NULL) AS payroll_cycle,
       if(regexp_full_match(trim(ssn, ' '), '[0-9]{1,9}'), TRY_CAST(ssn AS INT), NULL) AS ssn,
       if(m.company_no = 1, 1, 2) AS location_code,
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
       m.employee_no,
       h.check_date AS period,
       (reg_hours + ovt_hours + oth_hours)::DECIMAL(18, 2) AS total_hours,
       amount,
       ded_no::VARCHAR AS ded_no,
       if(dept_no = 47 OR trim(empl_type[1:4], ' ') LIKE '%P', 'N', 'Y') AS emp_eligibility,
       pay_type
FROM employee_master m
JOIN pay_history h USING (company_no, employee_no)
JOIN deductions d ON d.employee_no = h.employee_no AND d.check_date = h.check_date
WHERE m.company_no IN (1, 30) AND d.ded_no IN (401, 402, 410, 411)
  AND h.check_date BETWEEN 20210101 AND 20210814
