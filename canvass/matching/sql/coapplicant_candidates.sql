WITH supported AS (
  SELECT o.job_global_id, candidate_id, sum(n_shared)::BIGINT AS support
  FROM job_overlaps o JOIN applicants a ON a.job_global_id = other_job_id
  WHERE n_shared >= 2 AND 10 * n_shared >= n_union GROUP BY ALL
)
SELECT job_global_id,
       row_number() OVER (PARTITION BY job_global_id ORDER BY support DESC, candidate_id)::INT AS pos,
       candidate_id, support
FROM supported SEMI JOIN listed USING (job_global_id)
ANTI JOIN barred USING (job_global_id, candidate_id) QUALIFY pos <= 100
