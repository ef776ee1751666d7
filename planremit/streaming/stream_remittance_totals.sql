-- Weekly totals per company and code, once every row has arrived.
WITH weekly AS (
    SELECT *, try_strptime(check_date::VARCHAR, '%Y%m%d')::DATE AS day,
           day + (6 - dayofweek(day))::INT AS saturday,
           posted_at >= saturday + 2 + TIME '06:00:00' AS late
    FROM deductions
    WHERE ded_no IN (401, 402, 410, 411) AND check_date >= 10000101 AND day IS NOT NULL
)
SELECT company_no, strftime(saturday, '%Y%m%d')::INT AS week_end, ded_no, count(*) AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount,
       count(*) FILTER (late) AS late_rows,
       coalesce(sum(amount) FILTER (late), 0)::DECIMAL(18, 2) AS late_amount
FROM weekly
GROUP BY ALL
