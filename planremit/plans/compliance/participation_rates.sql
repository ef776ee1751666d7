-- Eligible employees paid, and those contributing, per company, month and pay type.
WITH newest AS (
    FROM employee_master
    QUALIFY mst_id = max(mst_id) OVER (PARTITION BY company_no, employee_no)
), paid AS (
    SELECT DISTINCT company_no, employee_no, check_date // 100 AS pay_month
    FROM pay_history
    WHERE check_date >= 10000101 AND try_strptime(check_date::VARCHAR, '%Y%m%d') IS NOT NULL
), contributors AS (
    SELECT company_no, employee_no, check_date // 100 AS pay_month, sum(amount) AS saved
    FROM deductions
    WHERE ded_no IN (401, 402)
      AND check_date >= 10000101 AND try_strptime(check_date::VARCHAR, '%Y%m%d') IS NOT NULL
    GROUP BY ALL
    HAVING saved > 0
)
SELECT company_no, pay_month, coalesce(pay_type = 'S', false) AS salaried,
       count(*) AS eligible_paid, count(saved) AS participants,
       coalesce(sum(saved), 0)::DECIMAL(18, 2) AS contribution,
       count(saved) / count(*) AS participation_rate
FROM newest
JOIN paid USING (company_no, employee_no)
LEFT JOIN contributors USING (company_no, employee_no, pay_month)
WHERE NOT coalesce(dept_no = 47 OR trim(empl_type[1:4], ' ') LIKE '%P', false)
GROUP BY ALL
