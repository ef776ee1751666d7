-- Missed pay dates grouped by the repaid dates on either side of them.
WITH due AS (
    SELECT DISTINCT company_no, employee_no, check_date, unnest([410, 411]) AS ded_no
    FROM pay_history
    WHERE check_date >= 10000101 AND try_strptime(check_date::VARCHAR, '%Y%m%d') IS NOT NULL
), paid AS (
    SELECT company_no, employee_no, ded_no, check_date,
           if(sum(amount) > 0, sum(amount), NULL)::DECIMAL(18, 2) AS payment
    FROM due LEFT JOIN deductions USING (company_no, employee_no, check_date, ded_no)
    GROUP BY ALL
), framed AS (
    SELECT *,
           last_value(payment IGNORE NULLS) OVER (loan ORDER BY check_date) AS last_payment,
           min(check_date) FILTER (payment > 0) OVER (loan ORDER BY check_date DESC) AS resumed_on
    FROM paid
    WINDOW loan AS (PARTITION BY company_no, employee_no, ded_no)
)
SELECT company_no, employee_no, ded_no,
       min(check_date) AS first_missed, max(check_date) AS last_missed, count(*) AS missed_dates,
       last_payment, resumed_on
FROM framed
WHERE payment IS NULL AND last_payment IS NOT NULL
GROUP BY ALL
HAVING missed_dates >= 2
