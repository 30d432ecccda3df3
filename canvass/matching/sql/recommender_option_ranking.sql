WITH nearest AS (
  SELECT job_global_id, other_job_id, n_shared / n_union AS similarity
  FROM job_overlaps WHERE n_shared >= 2
  QUALIFY row_number() OVER (PARTITION BY job_global_id ORDER BY similarity DESC, other_job_id) <= 10
), offered AS (
  SELECT job_global_id, candidate_id, score, false AS borrowed FROM contactable
  UNION ALL
  SELECT *, true
  FROM (SELECT n.job_global_id, candidate_id, max(score * similarity)
        FROM nearest n JOIN eligible e ON e.job_global_id = other_job_id GROUP BY ALL)
  ANTI JOIN barred USING (job_global_id, candidate_id)
  ANTI JOIN contactable USING (job_global_id, candidate_id)
)
SELECT job_global_id,
       row_number() OVER (PARTITION BY job_global_id
                          ORDER BY borrowed, score DESC, candidate_id)::INT AS pos,
       candidate_id, score, borrowed
FROM offered SEMI JOIN listed USING (job_global_id) QUALIFY pos <= 100
