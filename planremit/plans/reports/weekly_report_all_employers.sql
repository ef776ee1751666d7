-- The corrected week to 2021-08-14 for every company that has settings.
WITH checks AS (
    SELECT *, reg_hours + ovt_hours + oth_hours AS hours
    FROM pay_history
    WHERE check_date BETWEEN 20210101 AND 20210814
), money AS (
    SELECT company_no, employee_no, check_date AS period,
           coalesce(sum(amount) FILTER (ded_no IN (401, 402)), 0)::DECIMAL(18, 2) AS contribution,
           coalesce(sum(amount) FILTER (ded_no IN (410, 411)), 0)::DECIMAL(18, 2) AS loan_payment
    FROM deductions
    WHERE ded_no IN (401, 402, 410, 411) AND check_date BETWEEN 20210810 AND 20210814
    GROUP BY ALL
), figures AS (
    SELECT company_no, employee_no, period, contribution, loan_payment,
           coalesce(sum(hours), 0) AS recorded,
           nullif(sum(hours) FILTER (check_date = period), 0) AS period_hours
    FROM money JOIN checks USING (company_no, employee_no)
    GROUP BY ALL
    HAVING bool_or(check_date = period)
)
SELECT employer_id, location_code, payroll_cycle, mst_id, company_no, employee_no, period,
       if(pay_type = 'S', 32::BIGINT * coalesce(salaried_week_hours, 40), recorded)::DECIMAL(18, 2)
           AS ytd_hours,
       period_hours::DECIMAL(18, 2) AS period_hours, contribution, loan_payment
FROM employee_master
JOIN figures USING (company_no, employee_no)
JOIN plan_companies USING (company_no)
