-- Each cleaned field of a journal entry against the record's entry before it.
WITH entries AS (
    SELECT DISTINCT * FROM employee_changes WHERE change_type <> 'D'
), cells AS (
    SELECT change_id, field_name, mst_id, changed_at, coalesce(trim(cell, ' '), '') AS new_value
    FROM entries UNPIVOT INCLUDE NULLS (
        cell FOR field_name IN (last_name, first_name, addr1, addr2, city, state, zip, status_code)
    )
)
SELECT change_id, field_name, mst_id, changed_at,
       lag(new_value) OVER (PARTITION BY mst_id, field_name ORDER BY changed_at, change_id)
           AS old_value,
       new_value
FROM cells
QUALIFY old_value <> new_value
