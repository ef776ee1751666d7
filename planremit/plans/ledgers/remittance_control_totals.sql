-- Plan money and participants per company and week, with all subtotals.
WITH weekly AS (
    SELECT *, try_strptime(check_date::VARCHAR, '%Y%m%d')::DATE AS day,
           strftime(day + (6 - dayofweek(day))::INT, '%Y%m%d')::INT AS saturday
    FROM deductions
    WHERE ded_no IN (401, 402, 410, 411) AND check_date >= 10000101 AND day IS NOT NULL
)
SELECT ['company_week', 'company', 'week', 'all'][grouping(w.company_no, saturday) + 1]
           AS total_level,
       coalesce(w.company_no, 0) AS company_no,
       coalesce(saturday, 0) AS week_end,
       count(*) AS row_count,
       count(DISTINCT (w.company_no, employee_no)) AS participants,
       coalesce(sum(amount) FILTER (ded_no IN (401, 402)), 0)::DECIMAL(18, 2) AS contribution,
       coalesce(sum(amount) FILTER (ded_no IN (410, 411)), 0)::DECIMAL(18, 2) AS loan_payment,
       coalesce(sum(amount) FILTER (amount < 0), 0)::DECIMAL(18, 2) AS refunds
FROM weekly w
GROUP BY CUBE (w.company_no, saturday)
HAVING count(*) > 0
