-- Deductions that also match a paid employee of the same number in another reported company.
WITH receivers AS (
    SELECT DISTINCT company_no, employee_no, check_date
    FROM pay_history JOIN employee_master USING (company_no, employee_no)
    WHERE company_no IN (1, 30)
)
SELECT r.company_no, employee_no, d.company_no AS source_company_no,
       count(*) AS row_count, count(DISTINCT check_date) AS pay_dates,
       min(check_date) AS first_date, max(check_date) AS last_date,
       coalesce(sum(amount) FILTER (ded_no IN (401, 402)), 0)::DECIMAL(18, 2) AS contribution,
       coalesce(sum(amount) FILTER (ded_no IN (410, 411)), 0)::DECIMAL(18, 2) AS loan_payment
FROM receivers r JOIN deductions d USING (employee_no, check_date)
WHERE d.company_no <> r.company_no AND ded_no IN (401, 402, 410, 411)
GROUP BY ALL
