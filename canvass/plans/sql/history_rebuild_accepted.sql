SELECT run_id, job_global_id AS job_id, pos, run_date AS recommend_at, candidate_id
FROM sends WHERE accepted
