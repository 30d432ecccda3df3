WITH RECURSIVE edges AS (
  SELECT *, count(*) OVER (PARTITION BY job_global_id) AS job_edges,
         count(*) OVER (PARTITION BY candidate_id) AS person_edges,
         (job_global_id IN (SELECT job_global_id FROM listed))::DOUBLE AS seed
  FROM applicants
), walk(step, candidate_id, weight) AS (
  SELECT 1, candidate_id, sum(seed / job_edges) FROM edges GROUP BY candidate_id
  UNION ALL
  SELECT step + 1, candidate_id, sum((0.85 * received + 0.15 * seed) / job_edges)
  FROM (SELECT step, job_global_id, sum(weight / person_edges) AS received
        FROM walk JOIN edges USING (candidate_id) WHERE step < 10 GROUP BY step, job_global_id)
  JOIN edges USING (job_global_id) GROUP BY step, candidate_id
)
SELECT candidate_id, weight FROM walk WHERE step = 10
