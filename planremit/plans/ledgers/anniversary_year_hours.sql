-- Hours per record and year of service since rehire or hire.
WITH records AS (
    SELECT mst_id, company_no, employee_no,
           CASE WHEN adj_hire_date >= 10000101
                     AND try_strptime(adj_hire_date::VARCHAR, '%Y%m%d') IS NOT NULL
                THEN adj_hire_date
                WHEN hire_date >= 10000101
                     AND try_strptime(hire_date::VARCHAR, '%Y%m%d') IS NOT NULL
                THEN hire_date
           END AS start_date
    FROM employee_master
), years AS (
    SELECT mst_id,
           check_date // 10000 - start_date // 10000
               + if(check_date % 10000 >= start_date % 10000, 1, 0) AS service_year,
           start_date,
           coalesce(sum(reg_hours + ovt_hours + oth_hours), 0)::DECIMAL(18, 2) AS hours
    FROM records JOIN pay_history USING (company_no, employee_no)
    WHERE check_date >= start_date AND try_strptime(check_date::VARCHAR, '%Y%m%d') IS NOT NULL
    GROUP BY ALL
)
SELECT *, hours >= 1000 AS credited,
       (count(*) FILTER (hours >= 1000) OVER (PARTITION BY mst_id ORDER BY service_year))::INT
           AS credited_years
FROM years
