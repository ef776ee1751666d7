-- The problems of each row in the file for the week to 2021-08-14.
WITH report AS (
    SELECT mst_id, h.check_date AS period, m.employee_no, status_code, dept_no, empl_type,
           if(regexp_full_match(trim(ssn, ' '), '[0-9]{1,9}'), TRY_CAST(ssn AS INT), NULL)
               AS account,
           coalesce(sum(amount) FILTER (ded_no IN (401, 402)), 0)::DECIMAL(18, 2) AS contribution,
           coalesce(sum(amount) FILTER (ded_no IN (410, 411)), 0)::DECIMAL(18, 2) AS loan_payment
    FROM employee_master m
    JOIN pay_history h USING (company_no, employee_no)
    JOIN deductions d ON d.employee_no = h.employee_no AND d.check_date = h.check_date
    WHERE m.company_no IN (1, 30) AND ded_no IN (401, 402, 410, 411)
      AND h.check_date BETWEEN 20210810 AND 20210814
    GROUP BY ALL
), problems AS (
    SELECT *, 'no_ssn' AS problem FROM report WHERE account IS NULL
    UNION ALL SELECT *, 'no_sponsor' FROM report WHERE employee_no <= 0
    UNION ALL SELECT *, 'no_status' FROM report WHERE (status_code IN ('A', 'I')) IS NOT TRUE
    UNION ALL SELECT *, 'negative_amount' FROM report WHERE contribution < 0 OR loan_payment < 0
    UNION ALL SELECT *, 'ineligible' FROM report
    WHERE contribution > 0 AND (dept_no = 47 OR trim(empl_type[1:4], ' ') LIKE '%P')
    UNION ALL SELECT *, 'shared_account' FROM report
    QUALIFY count(account) OVER (PARTITION BY account, period) > 1
)
SELECT mst_id, period, problem, contribution, loan_payment FROM problems
