-- Equal plan deductions beyond the number of different checks of their date.
WITH repeated AS (
    SELECT company_no, employee_no, check_date, ded_no, amount, count(*) AS copies,
           min(posted_at) AS first_posted, max(posted_at) AS last_posted
    FROM deductions
    WHERE ded_no IN (401, 402, 410, 411) AND amount <> 0
    GROUP BY ALL
), paid AS (
    SELECT company_no, employee_no, check_date, count(*) AS different_checks
    FROM (SELECT DISTINCT * EXCLUDE (posted_at) FROM pay_history)
    GROUP BY ALL
)
SELECT company_no, employee_no, check_date, ded_no, amount, copies,
       coalesce(different_checks, 0) AS checks,
       (amount * (copies - coalesce(different_checks, 1)))::DECIMAL(18, 2) AS excess_amount,
       first_posted, last_posted
FROM repeated LEFT JOIN paid USING (company_no, employee_no, check_date)
WHERE copies > coalesce(different_checks, 1)
