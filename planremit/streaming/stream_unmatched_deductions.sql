-- Plan deductions without a check posted within 72 hours, once every row has arrived.
SELECT company_no, employee_no, check_date, count(*) AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount, min(posted_at) AS first_posted
FROM deductions d
WHERE ded_no IN (401, 402, 410, 411) AND posted_at IS NOT NULL
  AND NOT EXISTS (
      FROM pay_history h
      WHERE h.company_no = d.company_no AND h.employee_no = d.employee_no
        AND h.check_date = d.check_date
        AND h.posted_at BETWEEN d.posted_at - INTERVAL 72 HOURS AND d.posted_at + INTERVAL 72 HOURS
  )
GROUP BY ALL
