-- Amounts above five times the lower median of a series of at least eight.
WITH payments AS (
    FROM deductions WHERE ded_no IN (401, 402, 410, 411) AND amount > 0
), medians AS (
    SELECT company_no, employee_no, ded_no, count(*) AS history_rows,
           list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount
    FROM payments
    GROUP BY ALL
)
SELECT company_no, employee_no, ded_no, check_date, amount, count(*) AS row_count,
       median_amount, history_rows
FROM payments JOIN medians USING (company_no, employee_no, ded_no)
WHERE history_rows >= 8 AND amount > 5 * median_amount
GROUP BY ALL
