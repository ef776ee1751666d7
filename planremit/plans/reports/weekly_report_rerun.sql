-- The store after a rerun: the first week with all its postings, the second as it was sent.
WITH last_runs(period_start, period_end, cutoff, flat_hours) AS (
    VALUES (20210803, 20210807, TIMESTAMP 'infinity', 1240),
           (20210810, 20210814, TIMESTAMP '2021-08-16 06:00:00', 1280)
), per_code AS (
    SELECT period_start, period_end, mst_id, h.check_date AS period, ded_no,
           if(pay_type = 'S', flat_hours, NULL) AS flat_hours,
           coalesce(sum(reg_hours + ovt_hours + oth_hours), 0) AS hours,
           coalesce(sum(amount), 0) AS amount
    FROM employee_master m
    JOIN pay_history h USING (company_no, employee_no)
    JOIN deductions d ON d.employee_no = h.employee_no AND d.check_date = h.check_date
    JOIN last_runs ON h.check_date BETWEEN 20210101 AND period_end
    WHERE m.company_no IN (1, 30) AND ded_no IN (401, 402, 410, 411)
      AND coalesce(h.posted_at < cutoff, true) AND coalesce(d.posted_at < cutoff, true)
    GROUP BY ALL
)
SELECT period_end, mst_id, period,
       coalesce(flat_hours, sum(sum(hours)) OVER (PARTITION BY period_end, mst_id))::DECIMAL(18, 2)
           AS ytd_hours,
       nullif(max(hours), 0)::DECIMAL(18, 2) AS period_hours,
       sum(if(ded_no IN (401, 402), amount, 0))::DECIMAL(18, 2) AS contribution,
       sum(if(ded_no IN (410, 411), amount, 0))::DECIMAL(18, 2) AS loan_payment
FROM per_code
GROUP BY period_start, period_end, mst_id, period, flat_hours
QUALIFY period >= period_start
