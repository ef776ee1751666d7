-- How many run dates cover each date with reportable money.
WITH windows AS (
    SELECT DISTINCT run_date, strftime(run_date - 2, '%Y%m%d')::INT AS last_day,
           greatest(strftime(run_date - 6, '%Y%m%d')::INT, year(run_date) * 10000 + 101)
               AS first_day
    FROM report_runs
), money AS (
    SELECT check_date, count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount
    FROM deductions
    WHERE company_no IN (1, 30) AND ded_no IN (401, 402, 410, 411)
    GROUP BY ALL
)
SELECT check_date, count(run_date) AS run_dates,
       min(run_date) AS first_run, max(run_date) AS last_run,
       CASE count(run_date) WHEN 0 THEN 'missed' WHEN 1 THEN 'once' ELSE 'repeated' END AS coverage,
       row_count, amount
FROM money LEFT JOIN windows ON check_date BETWEEN first_day AND last_day
GROUP BY ALL
