-- People, hours and plan money of each company in the week to 2021-08-14.
WITH worked AS (
    SELECT company_no, count(DISTINCT employee_no) AS paid,
           sum(reg_hours + ovt_hours + oth_hours) AS hours
    FROM pay_history
    WHERE check_date BETWEEN 20210810 AND 20210814
    GROUP BY ALL
), employees AS (
    SELECT company_no, employee_no,
           sum(amount) FILTER (ded_no IN (401, 402)) AS saved,
           sum(amount) FILTER (ded_no IN (410, 411)) AS repaid
    FROM deductions
    WHERE ded_no IN (401, 402, 410, 411) AND check_date BETWEEN 20210810 AND 20210814
    GROUP BY ALL
)
SELECT company_no, company_no IN (1, 30) AS reported, coalesce(paid, 0) AS paid_employees,
       count(*) FILTER (saved > 0) AS contributors, count(*) FILTER (repaid > 0) AS borrowers,
       coalesce(hours, 0)::DECIMAL(18, 2) AS hours,
       coalesce(sum(saved), 0)::DECIMAL(18, 2) AS contribution,
       coalesce(sum(repaid), 0)::DECIMAL(18, 2) AS loan_payment
FROM (FROM worked FULL JOIN employees USING (company_no))
GROUP BY ALL
