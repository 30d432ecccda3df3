WITH runs AS (
  SELECT DISTINCT job_id, recommend_at FROM rec_history
), known AS (
  SELECT runs.*, candidate_id, 'applicant' AS kind FROM runs JOIN applications
    ON job_global_id = job_id AND loaded_at < timezone('UTC', recommend_at::TIMESTAMP)
  UNION ALL
  SELECT runs.*, candidate_id, 'recommended' FROM runs JOIN rec_history h
    ON h.job_id = runs.job_id AND h.recommend_at < runs.recommend_at
  UNION ALL
  SELECT *, unnest((SELECT list(candidate_id) FROM staff_ids)), 'staff' FROM runs
)
SELECT job_id, recommend_at,
       count(DISTINCT candidate_id) FILTER (kind = 'applicant') AS n_applicants,
       count(DISTINCT candidate_id) FILTER (kind = 'recommended') AS n_recommended,
       count(DISTINCT candidate_id) AS n_excluded
FROM runs LEFT JOIN known USING (job_id, recommend_at) GROUP BY ALL
