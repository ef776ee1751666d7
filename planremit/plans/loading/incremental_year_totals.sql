-- The totals after all three loads, computed over all rows at once.
WITH postings AS (
    SELECT *, reg_hours + ovt_hours + oth_hours AS hours FROM pay_history
    UNION ALL BY NAME
    FROM deductions WHERE ded_no IN (401, 402, 410, 411)
)
SELECT company_no, employee_no, check_date // 10000 AS check_year,
       coalesce(sum(hours), 0)::DECIMAL(18, 2) AS hours,
       coalesce(sum(amount) FILTER (ded_no IN (401, 402)), 0)::DECIMAL(18, 2) AS contribution,
       coalesce(sum(amount) FILTER (ded_no IN (410, 411)), 0)::DECIMAL(18, 2) AS loan_payment,
       CASE WHEN max(posted_at) >= '2021-08-16' THEN 3
            WHEN max(posted_at) >= '2021-01-01' THEN 2
            ELSE 1
       END AS last_load
FROM postings
WHERE check_date >= 10000101 AND try_strptime(check_date::VARCHAR, '%Y%m%d') IS NOT NULL
GROUP BY ALL
