-- Employee years whose contributions reached 17550, once every row has arrived.
WITH running AS (
    SELECT company_no, employee_no, check_date // 10000 AS plan_year, check_date,
           (sum(amount) OVER (employee_year ORDER BY check_date))::DECIMAL(18, 2) AS so_far,
           (sum(amount) OVER employee_year)::DECIMAL(18, 2) AS year_total
    FROM deductions
    WHERE ded_no IN (401, 402)
      AND check_date >= 10000101 AND try_strptime(check_date::VARCHAR, '%Y%m%d') IS NOT NULL
    WINDOW employee_year AS (PARTITION BY company_no, employee_no, check_date // 10000)
)
SELECT company_no, employee_no, plan_year, min(check_date) AS reached_date,
       arg_min(so_far, check_date) AS total_then, year_total
FROM running
WHERE so_far >= 17550
GROUP BY ALL
