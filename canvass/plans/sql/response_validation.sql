SELECT job_global_id, status, u.candidate_ids, len(u.candidate_ids) AS n_candidates,
       n_entries - len(u.candidate_ids) AS n_dropped
FROM checked_responses LEFT JOIN usable_lists u USING (job_global_id)
