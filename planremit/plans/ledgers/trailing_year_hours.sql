-- Hours and pay dates in the 366 days that end with each real pay date.
WITH pay_dates AS (
    SELECT company_no, employee_no, check_date,
           sum(reg_hours + ovt_hours + oth_hours)::DECIMAL(18, 2) AS hours
    FROM pay_history
    WHERE check_date >= 10000101 AND try_strptime(check_date::VARCHAR, '%Y%m%d') IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (sum(hours) OVER last_year)::DECIMAL(18, 2) AS trailing_hours,
       count(*) OVER last_year AS trailing_pay_dates
FROM pay_dates
WINDOW last_year AS (
    PARTITION BY company_no, employee_no ORDER BY try_strptime(check_date::VARCHAR, '%Y%m%d')
    RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND CURRENT ROW
)
