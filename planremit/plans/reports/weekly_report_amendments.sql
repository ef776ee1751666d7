-- The week to 2021-08-14 with all postings, where it differs from the file of Monday 06:00.
WITH per_code AS (
    SELECT as_sent, mst_id, pay_type, h.check_date AS period, ded_no,
           coalesce(sum(reg_hours + ovt_hours + oth_hours), 0) AS hours,
           coalesce(sum(amount), 0) AS amount
    FROM employee_master m
    JOIN pay_history h USING (company_no, employee_no)
    JOIN deductions d ON d.employee_no = h.employee_no AND d.check_date = h.check_date
    JOIN (VALUES (true), (false)) versions(as_sent)
      ON NOT as_sent OR coalesce(greatest(h.posted_at, d.posted_at) < '2021-08-16 06:00:00', true)
    WHERE m.company_no IN (1, 30) AND ded_no IN (401, 402, 410, 411)
      AND h.check_date BETWEEN 20210101 AND 20210814
    GROUP BY ALL
), figures AS (
    SELECT as_sent, mst_id, period,
           if(pay_type = 'S', 1280, sum(sum(hours)) OVER (PARTITION BY as_sent, mst_id)) AS ytd,
           max(hours) AS hours,
           sum(if(ded_no IN (401, 402), amount, 0)) AS saved,
           sum(if(ded_no IN (410, 411), amount, 0)) AS repaid
    FROM per_code
    GROUP BY as_sent, mst_id, pay_type, period
    QUALIFY period >= 20210810
)
SELECT mst_id, period, if(bool_or(as_sent), 'changed', 'added') AS amendment,
       sum(if(as_sent, -ytd, ytd))::DECIMAL(18, 2) AS ytd_hours_change,
       sum(if(as_sent, -hours, hours))::DECIMAL(18, 2) AS period_hours_change,
       sum(if(as_sent, -saved, saved))::DECIMAL(18, 2) AS contribution_change,
       sum(if(as_sent, -repaid, repaid))::DECIMAL(18, 2) AS loan_payment_change
FROM figures
GROUP BY mst_id, period
HAVING amendment = 'added' OR ytd_hours_change <> 0 OR period_hours_change <> 0
    OR contribution_change <> 0 OR loan_payment_change <> 0
