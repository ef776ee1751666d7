-- Rejected checks and deductions per pay date and first reason.
WITH all_rows(table_name, company_no, employee_no, check_date, measure) AS (
    SELECT 'pay_history', company_no, employee_no, check_date, reg_hours + ovt_hours + oth_hours
    FROM pay_history
    UNION ALL
    SELECT 'deductions', company_no, employee_no, check_date, amount FROM deductions
), judged AS (
    SELECT * EXCLUDE (measure),
           CASE WHEN check_date < 10000101 OR try_strptime(check_date::VARCHAR, '%Y%m%d') IS NULL
                THEN 'bad_date'
                WHEN NOT EXISTS (
                    FROM employee_master m
                    WHERE m.company_no = r.company_no AND m.employee_no = r.employee_no
                ) THEN 'no_master'
                WHEN NOT EXISTS (
                    FROM pay_history h
                    WHERE h.company_no = r.company_no AND h.employee_no = r.employee_no
                      AND h.check_date = r.check_date
                ) THEN 'no_check'
                WHEN measure IS NULL THEN 'null_value'
           END AS reason
    FROM all_rows r
)
SELECT *, count(*) AS row_count FROM judged WHERE reason IS NOT NULL GROUP BY ALL
