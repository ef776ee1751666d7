-- The journal entry in force on each real pay date, where it disagrees with the master.
WITH pay_dates AS (
    SELECT DISTINCT mst_id, check_date, try_strptime(check_date::VARCHAR, '%Y%m%d')::DATE AS day,
           if(dept_no = 47 OR trim(empl_type[1:4], ' ') LIKE '%P', 'N', 'Y') AS eligibility_now
    FROM employee_master JOIN pay_history USING (company_no, employee_no)
    WHERE company_no IN (1, 30) AND check_date >= 10000101
), in_force AS (
    SELECT mst_id, check_date, change_id, change_type, eligibility_now,
           if(dept_no = 47 OR trim(empl_type[1:4], ' ') LIKE '%P', 'N', 'Y') AS eligibility_then
    FROM pay_dates JOIN employee_changes USING (mst_id)
    WHERE changed_at::DATE <= day
    QUALIFY row_number() OVER (
        PARTITION BY mst_id, check_date ORDER BY changed_at DESC, change_id DESC
    ) = 1
)
SELECT mst_id, check_date, change_id, eligibility_then, eligibility_now
FROM in_force
WHERE change_type <> 'D' AND eligibility_then <> eligibility_now
