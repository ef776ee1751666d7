-- Each refund with the latest payment of the opposite amount on or before it.
WITH postings AS (
    FROM deductions
    WHERE ded_no IN (401, 402, 410, 411)
      AND check_date >= 10000101 AND try_strptime(check_date::VARCHAR, '%Y%m%d') IS NOT NULL
), refunds AS (
    SELECT company_no, employee_no, check_date, ded_no, amount, count(*) AS reversal_rows
    FROM postings
    WHERE amount < 0
    GROUP BY ALL
), traced AS (
    SELECT *,
           (SELECT max(p.check_date) FROM postings p
            WHERE p.company_no = r.company_no AND p.employee_no = r.employee_no
              AND p.ded_no = r.ded_no AND p.amount = -r.amount
              AND p.check_date <= r.check_date) AS original_date
    FROM refunds r
)
SELECT *,
       date_diff('day', strptime(original_date::VARCHAR, '%Y%m%d'),
                 strptime(check_date::VARCHAR, '%Y%m%d'))::INT AS days_after
FROM traced
