SELECT try_cast(round(emp_no) AS HUGEINT)::VARCHAR AS code, description
FROM masters
WHERE master = 'employee'
