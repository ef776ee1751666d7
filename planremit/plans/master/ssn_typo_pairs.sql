-- Records of one birth date, compared digit by digit.
WITH identities AS (
    SELECT mst_id, company_no, employee_no,
           translate(ssn, ' -', '') AS digits, lpad(digits, 9, '0') AS padded,
           if(regexp_full_match(digits, '[0-9]{1,9}') AND padded <> repeat(padded[1], 9),
              padded, NULL) AS number,
           if(birth_date >= 10000101, try_strptime(birth_date::VARCHAR, '%Y%m%d'), NULL) AS born,
           nullif(lower(trim(first_name, ' ')), '') AS given,
           nullif(lower(trim(last_name, ' ')), '') AS surname
    FROM employee_master
), compared AS (
    SELECT a.mst_id AS mst_id_a, b.mst_id AS mst_id_b,
           [i FOR i IN range(1, 10) IF a.number[i] <> b.number[i]] AS positions,
           coalesce(a.given = b.given AND a.surname = b.surname, false) AS same_name
    FROM identities a JOIN identities b ON a.born = b.born AND a.mst_id < b.mst_id
)
SELECT mst_id_a, mst_id_b, positions[1]::INT AS digit_position, same_name
FROM compared
WHERE len(positions) = 1
