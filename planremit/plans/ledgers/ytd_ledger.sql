-- Hours and plan money per employee and real pay date, with running totals per year.
WITH worked AS (
    SELECT company_no, employee_no, check_date, sum(reg_hours + ovt_hours + oth_hours) AS hours
    FROM pay_history
    GROUP BY ALL
), withheld AS (
    SELECT company_no, employee_no, check_date,
           sum(amount) FILTER (ded_no IN (401, 402)) AS contribution,
           sum(amount) FILTER (ded_no IN (410, 411)) AS loan_payment
    FROM deductions
    WHERE ded_no IN (401, 402, 410, 411)
    GROUP BY ALL
), ledger AS (
    SELECT company_no, employee_no, check_date,
           coalesce(hours, 0)::DECIMAL(18, 2) AS hours,
           coalesce(contribution, 0)::DECIMAL(18, 2) AS contribution,
           coalesce(loan_payment, 0)::DECIMAL(18, 2) AS loan_payment
    FROM worked FULL JOIN withheld USING (company_no, employee_no, check_date)
)
SELECT *,
       (sum(hours) OVER so_far)::DECIMAL(18, 2) AS ytd_hours,
       (sum(contribution) OVER so_far)::DECIMAL(18, 2) AS ytd_contribution,
       (sum(loan_payment) OVER so_far)::DECIMAL(18, 2) AS ytd_loan_payment
FROM ledger
WHERE check_date >= 10000101 AND try_strptime(check_date::VARCHAR, '%Y%m%d') IS NOT NULL
WINDOW so_far AS (PARTITION BY company_no, employee_no, check_date // 10000 ORDER BY check_date)
