-- The receipts of the runs of 2021-08-09 and 2021-08-16.
WITH runs(run_date, period_start, period_end, kept_locally) AS (
    VALUES (DATE '2021-08-09', 20210803, 20210807, false),
           (DATE '2021-08-16', 20210810, 20210814, true)
), pairs AS (
    SELECT mst_id, h.check_date, ded_no, amount
    FROM employee_master m
    JOIN pay_history h USING (company_no, employee_no)
    JOIN deductions d ON d.employee_no = h.employee_no AND d.check_date = h.check_date
    WHERE m.company_no IN (1, 30) AND ded_no IN (401, 402, 410, 411)
)
SELECT run_date, period_end || '.csv' AS report_name,
       'incoming/771202_' || period_end || '.csv.aes' AS delivered_name,
       count(DISTINCT (mst_id, check_date)) FILTER (mst_id IS NOT NULL) AS row_count,
       coalesce(sum(amount) FILTER (ded_no IN (401, 402)), 0)::DECIMAL(18, 2) AS contribution,
       coalesce(sum(amount) FILTER (ded_no IN (410, 411)), 0)::DECIMAL(18, 2) AS loan_payment,
       kept_locally
FROM runs LEFT JOIN pairs ON check_date BETWEEN period_start AND period_end
GROUP BY ALL
