-- Each reportable deduction tried against every run and check.
WITH windows AS (
    SELECT started_at, strftime(run_date - 2, '%Y%m%d')::INT AS last_day,
           greatest(strftime(run_date - 6, '%Y%m%d')::INT, year(run_date) * 10000 + 101)
               AS first_day
    FROM report_runs
), checks_seen AS (
    SELECT company_no, employee_no, check_date, started_at
    FROM pay_history JOIN windows ON check_date BETWEEN first_day AND last_day
    WHERE coalesce(posted_at < started_at, true)
), judged AS (
    SELECT *,
           CASE WHEN NOT EXISTS (
                    FROM employee_master m
                    WHERE m.company_no = d.company_no AND m.employee_no = d.employee_no
                ) THEN 'no_master'
                WHEN NOT EXISTS (
                    FROM pay_history h
                    WHERE h.company_no = d.company_no AND h.employee_no = d.employee_no
                      AND h.check_date = d.check_date
                ) THEN 'no_check'
                WHEN NOT EXISTS (
                    FROM windows WHERE d.check_date BETWEEN first_day AND last_day
                ) THEN 'no_run'
                WHEN NOT EXISTS (
                    FROM checks_seen s
                    WHERE s.company_no = d.company_no AND s.employee_no = d.employee_no
                      AND s.check_date = d.check_date AND coalesce(d.posted_at < started_at, true)
                ) THEN 'posted_late'
           END AS reason
    FROM deductions d
    WHERE company_no IN (1, 30) AND ded_no IN (401, 402, 410, 411)
)
SELECT company_no, employee_no, check_date, reason, count(*) AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount
FROM judged
WHERE reason IS NOT NULL
GROUP BY ALL
