-- Age, eligibility, hours and plan money per employee record and calendar year.
WITH worked AS (
    SELECT company_no, employee_no, check_date // 10000 AS plan_year,
           count(DISTINCT check_date) AS pay_dates, sum(reg_hours + ovt_hours + oth_hours) AS hours
    FROM pay_history
    WHERE check_date >= 10000101 AND try_strptime(check_date::VARCHAR, '%Y%m%d') IS NOT NULL
    GROUP BY ALL
), withheld AS (
    SELECT company_no, employee_no, check_date // 10000 AS plan_year,
           sum(amount) FILTER (ded_no IN (401, 402)) AS contribution,
           sum(amount) FILTER (ded_no IN (410, 411)) AS loan_payment
    FROM deductions
    WHERE ded_no IN (401, 402, 410, 411)
      AND check_date >= 10000101 AND try_strptime(check_date::VARCHAR, '%Y%m%d') IS NOT NULL
    GROUP BY ALL
)
SELECT mst_id, plan_year, company_no, employee_no,
       if(birth_date >= 10000101,
          plan_year - year(try_strptime(birth_date::VARCHAR, '%Y%m%d')), NULL)::INT AS age,
       if(dept_no = 47 OR trim(empl_type[1:4], ' ') LIKE '%P', 'N', 'Y') AS emp_eligibility,
       coalesce(pay_dates, 0) AS pay_dates,
       coalesce(hours, 0)::DECIMAL(18, 2) AS hours,
       if(pay_type = 'S', 2080, coalesce(hours, 0))::DECIMAL(18, 2) AS credited_hours,
       coalesce(contribution, 0)::DECIMAL(18, 2) AS contribution,
       coalesce(loan_payment, 0)::DECIMAL(18, 2) AS loan_payment
FROM (FROM worked FULL JOIN withheld USING (company_no, employee_no, plan_year))
JOIN employee_master USING (company_no, employee_no)
