SELECT row_number() OVER (ORDER BY min(line_no)) AS employee_id,
    name, email, phone, job_title, department
FROM (
    SELECT line_no, fields[1] AS name, fields[2] AS email, fields[3] AS phone,
        fields[4] AS job_title, fields[5] AS department
    FROM (${inbox_records}) WHERE feed = 'employees')
WHERE name IS NOT NULL
GROUP BY name, email, phone, job_title, department
