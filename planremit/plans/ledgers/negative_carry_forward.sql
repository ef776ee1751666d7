-- Refunds carried from pay date to pay date, step by step.
WITH RECURSIVE nets AS MATERIALIZED (
    SELECT company_no, employee_no, check_date,
           coalesce(sum(amount), 0)::DECIMAL(18, 2) AS net_amount,
           row_number() OVER (PARTITION BY company_no, employee_no ORDER BY check_date) AS step
    FROM deductions
    WHERE ded_no IN (401, 402)
      AND check_date >= 10000101 AND try_strptime(check_date::VARCHAR, '%Y%m%d') IS NOT NULL
    GROUP BY company_no, employee_no, check_date
), carried AS (
    SELECT *, 0::DECIMAL(18, 2) AS carry_in FROM nets WHERE step = 1
    UNION ALL
    SELECT n.*, greatest(c.carry_in - c.net_amount, 0)
    FROM carried c
    JOIN nets n
      ON n.company_no = c.company_no AND n.employee_no = c.employee_no AND n.step = c.step + 1
)
SELECT * EXCLUDE (step),
       greatest(net_amount - carry_in, 0)::DECIMAL(18, 2) AS remitted,
       greatest(carry_in - net_amount, 0)::DECIMAL(18, 2) AS carry_out
FROM carried
WHERE carry_in > 0 OR carry_out > 0
