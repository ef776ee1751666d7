-- Control totals of the three sources per check year.
WITH all_rows(table_name, company_no, employee_no, check_date, measure) AS (
    SELECT 'employee_master', company_no, employee_no, 0, 0 FROM employee_master
    UNION ALL
    SELECT 'pay_history', company_no, employee_no, check_date, reg_hours + ovt_hours + oth_hours
    FROM pay_history
    UNION ALL
    SELECT 'deductions', company_no, employee_no, check_date, amount FROM deductions
)
SELECT table_name,
       if(check_date >= 10000101 AND try_strptime(check_date::VARCHAR, '%Y%m%d') IS NOT NULL,
          check_date // 10000, 0) AS check_year,
       count(*) AS row_count,
       count(DISTINCT (company_no, employee_no)) AS employee_count,
       coalesce(sum(measure), 0)::DECIMAL(18, 2) AS control_total
FROM all_rows
GROUP BY ALL
