SELECT job_global_id, candidate_id, count(*) AS n_attempts, max(sent_at) AS last_sent_at,
       last(http_status ORDER BY sent_at, run_id, pos) AS last_status,
       count(r.candidate_id) > 0 AS in_history
FROM sends
LEFT JOIN recommended r USING (job_global_id, candidate_id)
ANTI JOIN applicants USING (job_global_id, candidate_id)
ANTI JOIN staff_ids USING (candidate_id)
GROUP BY job_global_id, candidate_id HAVING NOT bool_or(accepted)
