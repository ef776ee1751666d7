-- Recorded against reported hours in the year to 2021-08-14; a check weighs its deductions.
WITH checks AS (
    SELECT company_no, employee_no, reg_hours + ovt_hours + oth_hours AS hours,
           (SELECT count(*) FROM deductions d
            WHERE d.employee_no = h.employee_no AND d.check_date = h.check_date
              AND ded_no IN (401, 402, 410, 411)) AS weight
    FROM pay_history h
    WHERE company_no IN (1, 30) AND check_date BETWEEN 20210101 AND 20210814
), sums AS (
    SELECT mst_id, coalesce(pay_type = 'S', false) AS salaried,
           coalesce(sum(hours), 0)::DECIMAL(18, 2) AS recorded_hours,
           coalesce(sum(hours) FILTER (weight = 0), 0)::DECIMAL(18, 2) AS uncounted_hours,
           coalesce(sum(hours * (weight - 1)) FILTER (weight > 1), 0)::DECIMAL(18, 2)
               AS multiplied_hours,
           if(pay_type = 'S', 1280, coalesce(sum(hours * weight), 0))::DECIMAL(18, 2)
               AS reported_hours
    FROM employee_master JOIN checks USING (company_no, employee_no)
    GROUP BY mst_id, pay_type
)
SELECT *, (reported_hours - recorded_hours)::DECIMAL(18, 2) AS difference FROM sums
