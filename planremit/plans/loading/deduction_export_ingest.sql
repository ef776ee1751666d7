-- The status and the typed fields of every distinct export line.
WITH lines AS (
    SELECT DISTINCT file_name, line_no,
           if(ends_with(line_text, chr(13)), line_text[:-2], line_text) AS content
    FROM deduction_exports
    WHERE line_no <> 1
), split AS (
    SELECT *, [trim(field, ' ') FOR field IN string_split(content, ',')] AS f
    FROM lines
    WHERE trim(content, ' ') <> ''
), judged AS (
    SELECT *,
           CASE WHEN len(f) <> 5 THEN 'field_count'
                WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'company_no'
                WHEN NOT regexp_full_match(f[2], '[0-9]{1,18}') THEN 'employee_no'
                WHEN NOT regexp_full_match(f[3], '[1-9][0-9]{7}')
                     OR try_strptime(f[3], '%Y%m%d') IS NULL THEN 'check_date'
                WHEN NOT regexp_full_match(f[4], '[0-9]{1,9}') THEN 'ded_no'
                WHEN NOT regexp_full_match(f[5], '|-?[0-9]{1,9}([.][0-9][0-9]?)?') THEN 'amount'
                ELSE 'ok'
           END AS status
    FROM split
)
SELECT file_name, line_no, status,
       if(status = 'ok', f[1], NULL)::BIGINT AS company_no,
       if(status = 'ok', f[2], NULL)::BIGINT AS employee_no,
       if(status = 'ok', f[3], NULL)::INT AS check_date,
       if(status = 'ok', f[4], NULL)::INT AS ded_no,
       if(status = 'ok', nullif(f[5], ''), NULL)::DECIMAL(11, 2) AS amount
FROM judged
