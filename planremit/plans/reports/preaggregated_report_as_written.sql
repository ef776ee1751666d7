-- Each check of the year to 2021-08-14, once per contribution total and loan total of that week.
WITH checks AS (
    SELECT *, (reg_hours + ovt_hours + oth_hours)::DECIMAL(18, 2) AS hours
    FROM pay_history
    WHERE company_no IN (1, 30) AND check_date BETWEEN 20200814 AND 20210814
), with_sums AS (
    SELECT *,
           sum(hours) FILTER (check_date >= 20210101) OVER employee AS ytd_hours,
           sum(hours) OVER employee AS annual_hours
    FROM checks
    WINDOW employee AS (PARTITION BY company_no, employee_no)
), totals AS (
    SELECT company_no, employee_no, ded_no, TRY_CAST(sum(amount) AS DECIMAL(10, 2)) AS amount
    FROM deductions
    WHERE check_date BETWEEN 20210810 AND 20210814
    GROUP BY company_no, employee_no, check_date, ded_no
)
SELECT mst_id, employee_no, check_date AS period,
       ytd_hours::DECIMAL(18, 2) AS ytd_hours,
       hours AS period_hours,
       annual_hours::DECIMAL(18, 2) AS annual_hours,
       'A' AS source_code1, saved.amount AS cont_amount1,
       '' AS loan_number1, repaid.amount AS loan_pmt1
FROM employee_master
JOIN with_sums USING (company_no, employee_no)
JOIN totals saved USING (company_no, employee_no)
JOIN totals repaid USING (company_no, employee_no)
WHERE check_date >= 20210101 AND saved.ded_no IN (401, 402) AND repaid.ded_no IN (410, 411)
