-- Positive contributions per record and the first reason why they should not have been taken.
WITH dated AS (
    SELECT mst_id, dept_no, empl_type, amount, check_date,
           if(check_date >= 10000101, try_strptime(check_date::VARCHAR, '%Y%m%d'), NULL) AS paid,
           if(hire_date >= 10000101, try_strptime(hire_date::VARCHAR, '%Y%m%d'), NULL) AS hired,
           if(term_date >= 10000101, try_strptime(term_date::VARCHAR, '%Y%m%d'), NULL) AS gone,
           if(adj_hire_date >= 10000101, try_strptime(adj_hire_date::VARCHAR, '%Y%m%d'), NULL)
               AS back
    FROM employee_master JOIN deductions USING (company_no, employee_no)
    WHERE ded_no IN (401, 402) AND amount > 0
)
SELECT mst_id,
       CASE WHEN dept_no = 47 OR trim(empl_type[1:4], ' ') LIKE '%P' THEN 'excluded'
            WHEN paid < hired THEN 'before_hire'
            WHEN paid > gone + INTERVAL 30 DAYS
                 AND NOT coalesce(back > gone AND back <= paid, false) THEN 'after_termination'
       END AS reason,
       count(*) AS row_count, sum(amount)::DECIMAL(18, 2) AS amount,
       min(check_date) AS first_date, max(check_date) AS last_date
FROM dated
WHERE paid IS NOT NULL AND reason IS NOT NULL
GROUP BY ALL
