-- Plan deductions of the week to 2021-08-14 per employee, date and code.
SELECT company_no, employee_no, check_date, ded_no,
       count(*) AS row_count,
       TRY_CAST(sum(amount) FILTER (ded_no IN (401, 402)) AS DECIMAL(10, 2)) AS contribution,
       TRY_CAST(sum(amount) FILTER (ded_no IN (410, 411)) AS DECIMAL(10, 2)) AS loan_payment
FROM deductions
WHERE company_no IN (1, 30) AND ded_no IN (401, 402, 410, 411)
  AND check_date BETWEEN 20210810 AND 20210814
GROUP BY ALL
