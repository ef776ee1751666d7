-- The 60 pay dates with the smallest tickets in each company and year.
WITH units AS (
    SELECT company_no, employee_no, check_date, check_date // 10000 AS plan_year,
           sha256(concat_ws('|', 'audit', company_no, employee_no, check_date)) AS ticket,
           coalesce(sum(amount) FILTER (ded_no IN (401, 402)), 0)::DECIMAL(18, 2) AS contribution,
           coalesce(sum(amount) FILTER (ded_no IN (410, 411)), 0)::DECIMAL(18, 2) AS loan_payment
    FROM deductions
    WHERE ded_no IN (401, 402, 410, 411)
      AND check_date >= 10000101 AND try_strptime(check_date::VARCHAR, '%Y%m%d') IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY company_no, plan_year) AS stratum_units
    FROM units
    QUALIFY row_number() OVER (PARTITION BY company_no, plan_year ORDER BY ticket) <= 60
)
SELECT *, stratum_units / count(*) OVER (PARTITION BY company_no, plan_year) AS sample_weight
FROM ranked
