WITH shortlists AS (
  SELECT job_global_id, candidate_id, version,
         row_number() OVER (PARTITION BY job_global_id, version
                            ORDER BY max(score) DESC, candidate_id) AS pos
  FROM versioned_scores ANTI JOIN barred USING (job_global_id, candidate_id)
  WHERE candidate_id IS NOT NULL AND isfinite(score) AND nationality IN ('Malaysian', '')
  GROUP BY job_global_id, candidate_id, version
  QUALIFY pos <= 100
), places AS (
  SELECT job_global_id, candidate_id, a.pos AS current_pos, b.pos AS next_pos
  FROM (FROM shortlists WHERE version = 'v1.2') a
  FULL JOIN (FROM shortlists WHERE version = 'v1.3') b USING (job_global_id, candidate_id)
)
SELECT job_global_id, count(current_pos) AS n_current, count(next_pos) AS n_next,
       count(current_pos + next_pos) AS n_shared,
       n_shared / nullif(count(candidate_id), 0) AS overlap,
       avg(abs(current_pos - next_pos)) AS mean_shift
FROM listed LEFT JOIN places USING (job_global_id)
GROUP BY job_global_id
