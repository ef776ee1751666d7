-- Money posted before and after the last start of each run date.
WITH windows AS (
    SELECT max(started_at) AS cutoff, strftime(run_date - 2, '%Y%m%d')::INT AS period_end,
           greatest(strftime(run_date - 6, '%Y%m%d')::INT, year(run_date) * 10000 + 101)
               AS first_day
    FROM report_runs
    GROUP BY run_date
), judged AS (
    SELECT *, coalesce(posted_at >= cutoff, false) AS late, ded_no IN (410, 411) AS loan
    FROM deductions JOIN windows ON check_date BETWEEN first_day AND period_end
    WHERE company_no IN (1, 30) AND ded_no IN (401, 402, 410, 411)
)
SELECT period_end, company_no, employee_no, check_date, count(*) FILTER (late) AS late_rows,
       coalesce(sum(amount) FILTER (NOT loan AND NOT late), 0)::DECIMAL(18, 2)
           AS known_contribution,
       coalesce(sum(amount) FILTER (NOT loan AND late), 0)::DECIMAL(18, 2) AS late_contribution,
       coalesce(sum(amount) FILTER (loan AND NOT late), 0)::DECIMAL(18, 2) AS known_loan,
       coalesce(sum(amount) FILTER (loan AND late), 0)::DECIMAL(18, 2) AS late_loan
FROM judged
GROUP BY ALL
HAVING late_rows > 0
