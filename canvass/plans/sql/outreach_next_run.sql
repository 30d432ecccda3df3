SELECT DATE '2024-07-01' AS recommend_at, job_global_id AS job_id, pos, candidate_id
FROM recorded_from_scores
UNION ALL
SELECT DATE '2024-07-02', job_global_id,
       row_number() OVER (PARTITION BY job_global_id ORDER BY pos)::INT AS place, candidate_id
FROM contactable
SEMI JOIN listed USING (job_global_id)
ANTI JOIN recorded_from_scores USING (job_global_id, candidate_id)
QUALIFY place <= 100
