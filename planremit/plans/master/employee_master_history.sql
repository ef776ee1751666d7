-- Validity periods of status, department, employment type and pay type.
WITH saves AS (
    FROM employee_changes
    QUALIFY row_number() OVER (PARTITION BY mst_id, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    FROM saves
    WINDOW by_time AS (PARTITION BY mst_id ORDER BY changed_at)
    QUALIFY change_type = 'D'
         OR coalesce(lag(change_type) OVER by_time, 'D') = 'D'
         OR lag(status_code) OVER by_time IS DISTINCT FROM status_code
         OR lag(dept_no) OVER by_time IS DISTINCT FROM dept_no
         OR lag(empl_type) OVER by_time IS DISTINCT FROM empl_type
         OR lag(pay_type) OVER by_time IS DISTINCT FROM pay_type
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY mst_id ORDER BY changed_at) AS valid_to
    FROM turns
)
SELECT mst_id, (row_number() OVER (PARTITION BY mst_id ORDER BY changed_at))::INT AS version_no,
       changed_at AS valid_from, valid_to, status_code, dept_no, empl_type, pay_type
FROM periods
WHERE change_type <> 'D'
