-- The week to 2021-08-14 with every check and deduction counted once, within its own company.
WITH checks AS (
    SELECT *, reg_hours + ovt_hours + oth_hours AS hours
    FROM pay_history
    WHERE check_date BETWEEN 20200814 AND 20210814
), money AS (
    SELECT company_no, employee_no, check_date AS period,
           coalesce(sum(amount) FILTER (ded_no IN (401, 402)), 0)::DECIMAL(18, 2) AS contribution,
           coalesce(sum(amount) FILTER (ded_no IN (410, 411)), 0)::DECIMAL(18, 2) AS loan_payment
    FROM deductions
    WHERE ded_no IN (401, 402, 410, 411) AND check_date BETWEEN 20210810 AND 20210814
    GROUP BY ALL
)
SELECT mst_id, period, if(company_no = 1, 1, 2) AS location_code, employee_no, ssn,
       trim(last_name, ' ') AS last_name, trim(first_name, ' ') AS first_name,
       (sum(hours) FILTER (check_date >= 20210101))::DECIMAL(18, 2) AS ytd_hours,
       (sum(hours) FILTER (check_date = period))::DECIMAL(18, 2) AS period_hours,
       sum(hours)::DECIMAL(18, 2) AS annual_hours,
       contribution, loan_payment
FROM employee_master
JOIN money USING (company_no, employee_no)
JOIN checks USING (company_no, employee_no)
WHERE company_no IN (1, 30)
GROUP BY ALL
HAVING bool_or(check_date = period)
