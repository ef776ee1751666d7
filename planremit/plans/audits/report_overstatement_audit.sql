-- Reported figures, summed over the actual pairs, beside the figures that count each row once.
WITH per_code AS (
    SELECT h.company_no, employee_no, check_date, ded_no,
           coalesce(sum(reg_hours + ovt_hours + oth_hours), 0) AS hours,
           coalesce(sum(amount), 0) AS amount
    FROM pay_history h JOIN deductions USING (employee_no, check_date)
    WHERE h.company_no IN (1, 30) AND ded_no IN (401, 402, 410, 411)
    GROUP BY ALL
), reported AS (
    SELECT company_no, employee_no, check_date,
           sum(if(ded_no IN (401, 402), amount, 0))::DECIMAL(18, 2) AS reported_contribution,
           sum(if(ded_no IN (410, 411), amount, 0))::DECIMAL(18, 2) AS reported_loan,
           max(hours)::DECIMAL(18, 2) AS reported_hours
    FROM per_code
    GROUP BY ALL
), checks AS (
    SELECT company_no, employee_no, check_date, count(*) AS check_rows,
           coalesce(sum(reg_hours + ovt_hours + oth_hours), 0)::DECIMAL(18, 2) AS true_hours
    FROM pay_history
    GROUP BY ALL
), recorded AS (
    SELECT c.*, count(*) FILTER (d.company_no <> c.company_no) AS foreign_rows,
           coalesce(sum(amount) FILTER (d.company_no = c.company_no AND ded_no IN (401, 402)), 0)
               ::DECIMAL(18, 2) AS true_contribution,
           coalesce(sum(amount) FILTER (d.company_no = c.company_no AND ded_no IN (410, 411)), 0)
               ::DECIMAL(18, 2) AS true_loan
    FROM checks c JOIN deductions d USING (employee_no, check_date)
    WHERE ded_no IN (401, 402, 410, 411)
    GROUP BY ALL
)
SELECT mst_id, check_date, check_rows, foreign_rows, reported_contribution, true_contribution,
       reported_loan, true_loan, reported_hours, true_hours
FROM employee_master
JOIN reported USING (company_no, employee_no)
JOIN recorded USING (company_no, employee_no, check_date)
WHERE reported_contribution <> true_contribution
   OR reported_loan <> true_loan
   OR reported_hours <> true_hours
