WITH ranked AS (
  SELECT job_global_id, candidate_id,
         row_number() OVER (PARTITION BY job_global_id ORDER BY score DESC, candidate_id) AS place
  FROM best_scores
)
SELECT nationality, coalesce(nationality IN ('Malaysian', ''), false) AS allowed, count(*) AS n_pairs,
       count(DISTINCT candidate_id) AS n_candidates, count(*) FILTER (place <= 100) AS n_top
FROM (SELECT DISTINCT job_global_id, candidate_id, nationality FROM usable_scores)
JOIN ranked USING (job_global_id, candidate_id) GROUP BY nationality
