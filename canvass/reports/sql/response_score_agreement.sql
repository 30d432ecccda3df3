WITH placed AS (
  SELECT job_global_id, candidate_id, score, min(pos) AS pos
  FROM candidates LEFT JOIN best_scores USING (job_global_id, candidate_id) GROUP BY ALL
), contests AS (
  SELECT job_global_id, count(*) FILTER (a.score > b.score) AS higher,
         count(*) FILTER (a.score < b.score) AS lower
  FROM placed a JOIN placed b USING (job_global_id) WHERE a.pos < b.pos GROUP BY ALL
)
SELECT job_global_id, count(candidate_id) AS n_candidates, count(score) AS n_scored,
       coalesce(any_value(higher), 0) AS n_concordant, coalesce(any_value(lower), 0) AS n_discordant,
       (n_concordant - n_discordant) / nullif(n_concordant + n_discordant, 0) AS agreement
FROM usable_lists LEFT JOIN placed USING (job_global_id) LEFT JOIN contests USING (job_global_id)
GROUP BY job_global_id
