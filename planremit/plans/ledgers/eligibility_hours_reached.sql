-- The first date with 1000 hours in its calendar year, and the next contribution.
WITH running AS (
    SELECT company_no, employee_no, check_date,
           sum(reg_hours + ovt_hours + oth_hours) OVER (
               PARTITION BY company_no, employee_no, check_date // 10000 ORDER BY check_date
           ) AS hours
    FROM pay_history
    WHERE check_date >= 10000101 AND try_strptime(check_date::VARCHAR, '%Y%m%d') IS NOT NULL
), reached AS (
    SELECT company_no, employee_no, min(check_date) AS reached_date,
           arg_min(hours, check_date)::DECIMAL(18, 2) AS hours_then
    FROM running
    WHERE hours >= 1000
    GROUP BY ALL
), saved AS (
    FROM deductions
    WHERE ded_no IN (401, 402) AND amount > 0
      AND check_date >= 10000101 AND try_strptime(check_date::VARCHAR, '%Y%m%d') IS NOT NULL
), waits AS (
    SELECT reached.*, min(check_date) FILTER (check_date >= reached_date) AS contribution_date
    FROM reached LEFT JOIN saved USING (company_no, employee_no)
    GROUP BY ALL
)
SELECT *,
       date_diff('day', strptime(reached_date::VARCHAR, '%Y%m%d'),
                 strptime(contribution_date::VARCHAR, '%Y%m%d'))::INT AS days_waited
FROM waits
