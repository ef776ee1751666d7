-- Runs of loan payments at most 35 days apart, once every row has arrived.
WITH payments AS (
    SELECT *, try_strptime(check_date::VARCHAR, '%Y%m%d')::DATE AS day
    FROM deductions
    WHERE ded_no IN (410, 411) AND amount > 0 AND check_date >= 10000101 AND day IS NOT NULL
), starts AS (
    SELECT DISTINCT company_no, employee_no, ded_no, day, check_date AS first_date
    FROM payments p
    WHERE NOT EXISTS (
        FROM payments e
        WHERE e.company_no = p.company_no AND e.employee_no = p.employee_no
          AND e.ded_no = p.ded_no AND p.day - e.day BETWEEN 1 AND 35
    )
)
SELECT company_no, employee_no, ded_no, first_date, max(check_date) AS last_date,
       count(DISTINCT check_date) AS pay_dates, count(*) AS row_count,
       sum(amount)::DECIMAL(18, 2) AS amount
FROM payments ASOF JOIN starts USING (company_no, employee_no, ded_no, day)
GROUP BY ALL
