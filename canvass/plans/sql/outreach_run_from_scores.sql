SELECT job_global_id AS job_id, pos, candidate_id, DATE '2024-07-01' AS recommend_at,
       sent_by, name, cc
FROM recorded_from_scores
