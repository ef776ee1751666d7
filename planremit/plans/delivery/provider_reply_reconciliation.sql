-- The weeks of 2021-08-09 and 2021-08-16 are delivered with all postings; the rest went as logged.
WITH reports AS (
    SELECT run_date, NULL::TIMESTAMP AS cutoff
    FROM (VALUES (DATE '2021-08-09'), (DATE '2021-08-16')) delivered(run_date)
    UNION ALL
    SELECT run_date, max(started_at) FROM report_runs
    WHERE run_date NOT IN (DATE '2021-08-09', DATE '2021-08-16')
    GROUP BY run_date
), windows AS (
    SELECT strftime(run_date - 2, '%Y%m%d')::INT AS period_end, cutoff,
           greatest(strftime(run_date - 6, '%Y%m%d')::INT, year(run_date) * 10000 + 101) AS first_day
    FROM reports
), sent AS (
    SELECT period_end, if(m.company_no = 1, 1, 2) AS location_code, m.employee_no,
           h.check_date AS period, count(DISTINCT mst_id) AS sent_rows,
           coalesce(sum(amount) FILTER (ded_no IN (401, 402)), 0)::DECIMAL(18, 2) AS sent_contribution,
           coalesce(sum(amount) FILTER (ded_no IN (410, 411)), 0)::DECIMAL(18, 2) AS sent_loan
    FROM employee_master m
    JOIN pay_history h USING (company_no, employee_no)
    JOIN deductions d ON d.employee_no = h.employee_no AND d.check_date = h.check_date
    JOIN windows ON h.check_date BETWEEN first_day AND period_end
    WHERE m.company_no IN (1, 30) AND ded_no IN (401, 402, 410, 411)
      AND coalesce(h.posted_at < cutoff, true) AND coalesce(d.posted_at < cutoff, true)
    GROUP BY ALL
), replies AS (
    SELECT * REPLACE (
        coalesce(upper(trim(status, ' ')), '') AS status,
        coalesce(booked_contribution, 0)::DECIMAL(18, 2) AS booked_contribution,
        coalesce(booked_loan, 0)::DECIMAL(18, 2) AS booked_loan)
    FROM provider_replies
), last_replies AS (
    SELECT *, EXISTS (
        FROM replies u
        WHERE u.replied_at IS NULL AND u.period_end = r.period_end AND u.period = r.period
          AND u.location_code = r.location_code AND u.employee_no = r.employee_no
          AND (u.status <> r.status OR u.booked_contribution <> r.booked_contribution
               OR u.booked_loan <> r.booked_loan)) AS contradicted
    FROM replies r
    QUALIFY row_number() OVER (PARTITION BY period_end, location_code, employee_no, period
                               ORDER BY replied_at DESC NULLS LAST, reply_id DESC) = 1
)
SELECT period_end, location_code, employee_no, period,
       CASE WHEN sent.sent_rows IS NULL THEN 'unexpected'
            WHEN reply_id IS NULL THEN 'unanswered'
            WHEN contradicted THEN 'undated'
            WHEN status = 'R' THEN 'rejected'
            WHEN status <> 'A' THEN 'unreadable'
            WHEN sent_contribution <> booked_contribution OR sent_loan <> booked_loan THEN 'altered'
       END AS outcome,
       reason, coalesce(sent.sent_rows, 0) AS sent_rows,
       sent_contribution, booked_contribution, sent_loan, booked_loan,
       if(period_end IN (20210807, 20210814), 'delivery', 'run_log') AS basis
FROM sent FULL JOIN last_replies USING (period_end, location_code, employee_no, period)
WHERE outcome IS NOT NULL
