-- Each real pay date's contribution against that of the employee's pay date before.
WITH pay_dates AS (
    SELECT company_no, employee_no, check_date,
           coalesce(sum(amount) FILTER (ded_no IN (401, 402)), 0)::DECIMAL(18, 2) AS contribution
    FROM (SELECT DISTINCT company_no, employee_no, check_date FROM pay_history)
    LEFT JOIN deductions USING (company_no, employee_no, check_date)
    WHERE check_date >= 10000101 AND try_strptime(check_date::VARCHAR, '%Y%m%d') IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT company_no, employee_no, check_date,
           lag(check_date) OVER by_date AS previous_date,
           lag(contribution) OVER by_date AS previous_contribution,
           contribution
    FROM pay_dates
    WINDOW by_date AS (PARTITION BY company_no, employee_no ORDER BY check_date)
)
SELECT *,
       CASE WHEN previous_contribution <= 0 AND contribution > 0 THEN 'started'
            WHEN previous_contribution > 0 AND contribution <= 0 THEN 'stopped'
            WHEN previous_contribution > 0
                 AND 2 * abs(contribution - previous_contribution) > previous_contribution
            THEN if(contribution > previous_contribution, 'raised', 'lowered')
       END AS change_kind
FROM compared
WHERE change_kind IS NOT NULL
