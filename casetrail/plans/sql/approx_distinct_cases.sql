-- Steps and distinct cases per workgroup and month, over steps of known cases.
SELECT c.workgroup, CAST(date_trunc('month', s.created_at) AS DATE) AS month, count(*) AS exact_steps,
       CAST(count(DISTINCT s.case_id) AS DOUBLE) AS cases_estimate
FROM steps s JOIN cases c ON c.case_id = s.case_id
GROUP BY c.workgroup, CAST(date_trunc('month', s.created_at) AS DATE)
