-- Hours per employee in the year to 2021-08-14 and in the 365 days before that date.
SELECT company_no, employee_no,
       (sum(hours) FILTER (check_date >= 20210101))::DECIMAL(18, 2) AS ytd_hours,
       sum(hours)::DECIMAL(18, 2) AS annual_hours,
       count(*) AS check_rows,
       count(*) - count(hours) AS null_hour_rows
FROM (SELECT *, reg_hours + ovt_hours + oth_hours AS hours FROM pay_history)
WHERE company_no IN (1, 30) AND check_date BETWEEN 20200814 AND 20210814
GROUP BY ALL
