-- Yearly contributions per identity number, above the limit for the person's age.
WITH records AS (
    SELECT *, translate(ssn, ' -', '') AS digits, lpad(digits, 9, '0') AS person,
           if(birth_date >= 10000101, try_strptime(birth_date::VARCHAR, '%Y%m%d'), NULL) AS born
    FROM employee_master
), employments AS (
    SELECT DISTINCT person, company_no, employee_no,
           year(min(born) OVER (PARTITION BY person)) AS birth_year
    FROM records
    WHERE regexp_full_match(digits, '[0-9]{1,9}') AND person <> repeat(person[1], 9)
), years AS (
    SELECT person AS ssn, check_date // 10000 AS plan_year,
           count(DISTINCT (company_no, employee_no)) AS employee_count,
           sum(amount)::DECIMAL(18, 2) AS contribution,
           if(check_date // 10000 - birth_year >= 50, 26000, 19500)::DECIMAL(18, 2) AS year_limit
    FROM employments JOIN deductions USING (company_no, employee_no)
    WHERE ded_no IN (401, 402)
      AND check_date >= 10000101 AND try_strptime(check_date::VARCHAR, '%Y%m%d') IS NOT NULL
    GROUP BY ALL
)
SELECT *, (contribution - year_limit)::DECIMAL(18, 2) AS excess FROM years WHERE excess > 0
