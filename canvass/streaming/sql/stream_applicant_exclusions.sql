SELECT job_global_id, candidate_id, min(applied_at) AS first_applied_at,
       min(loaded_at) AS first_loaded_at
FROM applications GROUP BY ALL
