-- The figures of every logged run date, each summed over its own year to date.
WITH windows AS (
    SELECT DISTINCT
           year(run_date) * 10000 + 101 AS year_start,
           strftime(run_date - 6, '%Y%m%d')::INT AS period_start,
           strftime(run_date - 2, '%Y%m%d')::INT AS period_end,
           (dayofyear(run_date) - 3) // 7 * 40 AS flat_hours
    FROM report_runs
), per_code AS (
    SELECT mst_id, pay_type, h.check_date AS period, ded_no,
           coalesce(sum(reg_hours + ovt_hours + oth_hours), 0) AS hours,
           coalesce(sum(amount), 0) AS amount
    FROM employee_master m
    JOIN pay_history h USING (company_no, employee_no)
    JOIN deductions d ON d.employee_no = h.employee_no AND d.check_date = h.check_date
    WHERE m.company_no IN (1, 30) AND ded_no IN (401, 402, 410, 411)
    GROUP BY ALL
)
SELECT period_end, mst_id, period,
       if(pay_type = 'S', flat_hours, sum(sum(hours)) OVER (PARTITION BY period_end, mst_id))
           ::DECIMAL(18, 2) AS ytd_hours,
       nullif(max(hours), 0)::DECIMAL(18, 2) AS period_hours,
       sum(if(ded_no IN (401, 402), amount, 0))::DECIMAL(18, 2) AS contribution,
       sum(if(ded_no IN (410, 411), amount, 0))::DECIMAL(18, 2) AS loan_payment
FROM per_code JOIN windows ON period BETWEEN year_start AND period_end
GROUP BY period_start, period_end, flat_hours, mst_id, pay_type, period
QUALIFY period >= period_start
