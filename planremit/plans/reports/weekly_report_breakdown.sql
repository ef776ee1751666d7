-- The pairs of the year to 2021-08-14 summed per code, with the report's figures on every row.
WITH per_code AS (
    SELECT mst_id, pay_type, h.check_date AS period, ded_no,
           count(DISTINCT h.id) AS check_rows, count(DISTINCT d.id) AS deduction_rows,
           coalesce(sum(amount), 0)::DECIMAL(18, 2) AS code_amount,
           coalesce(sum(reg_hours + ovt_hours + oth_hours), 0)::DECIMAL(18, 2) AS hours
    FROM employee_master m
    JOIN (SELECT *, row_number() OVER () AS id FROM pay_history) h USING (company_no, employee_no)
    JOIN (SELECT *, row_number() OVER () AS id FROM deductions) d
      ON d.employee_no = h.employee_no AND d.check_date = h.check_date
    WHERE m.company_no IN (1, 30) AND ded_no IN (401, 402, 410, 411)
      AND h.check_date BETWEEN 20210101 AND 20210814
    GROUP BY ALL
)
SELECT mst_id, period, ded_no, check_rows, deduction_rows, code_amount,
       nullif(hours, 0) AS code_hours,
       if(pay_type = 'S', 1280, sum(hours) OVER (PARTITION BY mst_id))::DECIMAL(18, 2) AS ytd_hours,
       nullif(max(hours) OVER pay_date, 0) AS period_hours,
       (sum(if(ded_no IN (401, 402), code_amount, 0)) OVER pay_date)::DECIMAL(18, 2)
           AS contribution,
       (sum(if(ded_no IN (410, 411), code_amount, 0)) OVER pay_date)::DECIMAL(18, 2)
           AS loan_payment
FROM per_code
WINDOW pay_date AS (PARTITION BY mst_id, period)
