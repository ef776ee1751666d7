-- The master after its whole journal.
WITH deciding AS (
    FROM employee_changes
    QUALIFY row_number() OVER (PARTITION BY mst_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * EXCLUDE (change_id, change_type, changed_at), change_id AS last_change_id
FROM deciding
WHERE change_type <> 'D'
UNION ALL BY NAME
FROM employee_master ANTI JOIN deciding USING (mst_id)
