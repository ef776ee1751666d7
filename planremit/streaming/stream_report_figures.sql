-- The report's figures on all dates, once every row has arrived.
WITH per_code AS (
    SELECT mst_id, h.check_date AS period, ded_no,
           coalesce(sum(reg_hours + ovt_hours + oth_hours), 0) AS hours,
           coalesce(sum(amount), 0) AS amount
    FROM employee_master m
    JOIN pay_history h USING (company_no, employee_no)
    JOIN deductions d ON d.employee_no = h.employee_no AND d.check_date = h.check_date
    WHERE m.company_no IN (1, 30) AND ded_no IN (401, 402, 410, 411)
    GROUP BY ALL
)
SELECT mst_id, period, nullif(max(hours), 0)::DECIMAL(18, 2) AS period_hours,
       sum(if(ded_no IN (401, 402), amount, 0))::DECIMAL(18, 2) AS contribution,
       sum(if(ded_no IN (410, 411), amount, 0))::DECIMAL(18, 2) AS loan_payment
FROM per_code
GROUP BY ALL
