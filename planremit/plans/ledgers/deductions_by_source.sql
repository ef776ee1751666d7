-- One column per plan code for each employee and check date.
SELECT company_no, employee_no, check_date,
       (sum(amount) FILTER (ded_no = 401))::DECIMAL(18, 2) AS amount_401,
       (sum(amount) FILTER (ded_no = 402))::DECIMAL(18, 2) AS amount_402,
       (sum(amount) FILTER (ded_no = 410))::DECIMAL(18, 2) AS amount_410,
       (sum(amount) FILTER (ded_no = 411))::DECIMAL(18, 2) AS amount_411,
       coalesce(sum(amount) FILTER (ded_no IN (401, 402)), 0)::DECIMAL(18, 2) AS contribution,
       coalesce(sum(amount) FILTER (ded_no IN (410, 411)), 0)::DECIMAL(18, 2) AS loan_payment
FROM deductions
WHERE ded_no IN (401, 402, 410, 411)
GROUP BY ALL
