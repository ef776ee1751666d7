-- The dates of each logged run and the checks between them.
WITH windows AS (
    SELECT run_id, run_date,
           strftime(run_date - 6, '%Y%m%d')::INT AS window_start,
           strftime(run_date - 2, '%Y%m%d')::INT AS window_end,
           (year(run_date) * 10000 + 101)::INT AS year_start,
           strftime(run_date - 367, '%Y%m%d')::INT AS trailing_start,
           (abs(dayofyear(run_date) - 3) // 7)::INT AS whole_weeks
    FROM report_runs
)
SELECT *, whole_weeks * 40 AS salaried_hours, window_end || '.csv' AS file_name,
       (SELECT count(*) FROM pay_history
        WHERE company_no IN (1, 30)
          AND check_date BETWEEN greatest(window_start, year_start) AND window_end) AS check_rows
FROM windows
