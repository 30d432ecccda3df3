WITH ranked AS (
  SELECT job_global_id, score, a.candidate_id IS NOT NULL AS applied,
         row_number() OVER (PARTITION BY job_global_id ORDER BY score DESC, s.candidate_id) AS place
  FROM best_scores s LEFT JOIN applicants a USING (job_global_id, candidate_id)
), contests AS (
  SELECT job_global_id, avg((sign(a.score - b.score) + 1) / 2) AS auc
  FROM ranked a JOIN ranked b USING (job_global_id) WHERE a.applied AND NOT b.applied GROUP BY ALL
)
SELECT job_global_id, count(*) AS n_scored, count(*) FILTER (applied) AS n_applied,
       count(*) FILTER (applied AND place <= 100) AS hits_at_100,
       min(place) FILTER (applied) AS first_hit, any_value(auc) AS auc
FROM ranked LEFT JOIN contests USING (job_global_id) GROUP BY job_global_id
