WITH contacts AS (
  SELECT *, recommend_at > min(recommend_at) OVER (PARTITION BY job_id, candidate_id) AS repeated,
         timezone('UTC', recommend_at::TIMESTAMP) AS morning
  FROM (SELECT DISTINCT * FROM rec_history WHERE candidate_id IS NOT NULL)
), flagged AS (
  SELECT job_id, recommend_at, h.candidate_id, h.candidate_id IN (FROM staff_ids) AS is_staff,
         repeated AS recommended_before, count(applied_at) > 0 AS applied_before,
         applied_before AND count(*) FILTER (loaded_at < morning) = 0 AS loaded_late
  FROM contacts h LEFT JOIN applications a
    ON job_global_id = job_id AND a.candidate_id = h.candidate_id AND applied_at < morning
  GROUP BY job_id, recommend_at, h.candidate_id, repeated
)
SELECT * FROM flagged WHERE is_staff OR recommended_before OR applied_before
