-- Counts per column, taken from every cell of the three sources as text.
WITH described AS (
    SELECT 'employee_master' AS table_name, column_name, column_type,
           (SELECT count(*) FROM employee_master) AS row_count
    FROM (DESCRIBE employee_master)
    UNION ALL
    SELECT 'pay_history', column_name, column_type, (SELECT count(*) FROM pay_history)
    FROM (DESCRIBE pay_history)
    UNION ALL
    SELECT 'deductions', column_name, column_type, (SELECT count(*) FROM deductions)
    FROM (DESCRIBE deductions)
), cells(table_name, column_name, cell) AS (
    SELECT 'employee_master', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM employee_master) ON COLUMNS(*))
    UNION ALL
    SELECT 'pay_history', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM pay_history) ON COLUMNS(*))
    UNION ALL
    SELECT 'deductions', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM deductions) ON COLUMNS(*))
)
SELECT table_name, column_name, row_count,
       row_count - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       if(column_type = 'VARCHAR', count(*) FILTER (regexp_full_match(cell, ' *')), NULL)
           AS blank_count,
       if(column_type = 'VARCHAR',
          count(*) FILTER (regexp_matches(cell, '[^ ]') AND (cell LIKE ' %' OR cell LIKE '% ')),
          NULL) AS padded_count,
       if(column_type = 'VARCHAR', max(length(cell)), NULL)::INT AS max_length
FROM described LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, column_type, row_count
