-- Records by company, provider status and eligibility, once the whole journal has arrived.
WITH latest AS (
    FROM (FROM employee_changes UNION ALL BY NAME FROM employee_master)
    QUALIFY row_number() OVER (
        PARTITION BY mst_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
    ) = 1
)
SELECT coalesce(company_no, 0) AS company_no,
       CASE status_code WHEN 'A' THEN 'A' WHEN 'I' THEN 'T' ELSE '' END AS employee_status_code,
       if(dept_no = 47 OR trim(empl_type[1:4], ' ') LIKE '%P', 'N', 'Y') AS emp_eligibility,
       count(*) AS record_count
FROM latest
WHERE change_type IS DISTINCT FROM 'D'
GROUP BY ALL
