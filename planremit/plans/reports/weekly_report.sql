-- The weekly file of run date 2021-08-16, summed over the actual pairs of check and deduction.
WITH per_code AS (
    SELECT m.mst_id, h.check_date, d.ded_no,
           coalesce(sum(h.reg_hours + h.ovt_hours + h.oth_hours), 0) AS hours,
           coalesce(sum(d.amount), 0) AS amount
    FROM employee_master m
    JOIN pay_history h USING (company_no, employee_no)
    JOIN deductions d ON d.employee_no = h.employee_no AND d.check_date = h.check_date
    WHERE m.company_no IN (1, 30) AND d.ded_no IN (401, 402, 410, 411)
      AND h.check_date BETWEEN 20210101 AND 20210814
    GROUP BY ALL
), per_date AS (
    SELECT mst_id, check_date,
           nullif(max(hours), 0) AS period_hours,
           sum(sum(hours)) OVER (PARTITION BY mst_id) AS ytd_hours,
           sum(if(ded_no IN (401, 402), amount, 0)) AS contribution,
           sum(if(ded_no IN (410, 411), amount, 0)) AS loan_payment
    FROM per_code
    GROUP BY mst_id, check_date
), typed AS (
    SELECT if(employee_no > 0, 'INGWIN8', NULL) AS record_type,
           if(employee_no > 0, 771202, NULL) AS employer_id,
           if(employee_no > 0, 7, NULL) AS payroll_cycle,
           check_date AS period,
           if(regexp_full_match(trim(ssn, ' '), '[0-9]{1,9}'), TRY_CAST(ssn AS INT), NULL) AS ssn,
           if(company_no = 1, 1, 2) AS location_code,
           trim(last_name, ' ') AS last_name,
           trim(first_name, ' ') AS first_name,
           trim(middle_name, ' ')[1] AS mi,
           trim(addr1, ' ') AS addr1,
           trim(addr2, ' ') AS addr2,
           trim(city, ' ') AS city,
           state,
           trim(zip, ' ') AS zip,
           NULL AS zip2,
           CASE status_code WHEN 'A' THEN 'A' WHEN 'I' THEN 'T' END AS employee_status_code,
           birth_date, hire_date, term_date, adj_hire_date,
           if(pay_type = 'S', 1280, ytd_hours)::DECIMAL(18, 2) AS ytd_hours,
           period_hours::DECIMAL(18, 2) AS period_hours,
           NULL AS ann_hours,
           'A' AS source_code1, contribution::DECIMAL(18, 2) AS cont_amount1,
           NULL AS source_code2, NULL AS cont_amount2, NULL AS source_code3, NULL AS cont_amount3,
           NULL AS source_code4, NULL AS cont_amount4, NULL AS source_code5, NULL AS cont_amount5,
           NULL AS source_code6, NULL AS cont_amount6,
           NULL AS loan_number1, loan_payment::DECIMAL(18, 2) AS loan_pmt1,
           NULL AS loan_number2, NULL AS loan_pmt2, NULL AS loan_number3, NULL AS loan_pmt3,
           NULL AS loan_number4, NULL AS loan_pmt4, NULL AS loan_number5, NULL AS loan_pmt5,
           NULL AS loan_number6, NULL AS loan_pmt6,
           NULL AS reserved,
           if(dept_no = 47 OR trim(empl_type[1:4], ' ') LIKE '%P', 'N', 'Y') AS emp_eligibility,
           employee_no
    FROM per_date JOIN employee_master USING (mst_id)
    WHERE check_date >= 20210810
)
SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM typed
