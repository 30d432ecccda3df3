WITH facts AS (
  SELECT job_global_id, candidate_id, true AS applied, applied_at, NULL::DATE AS recommend_at,
         loaded_at < TIMESTAMPTZ '2024-06-01 00:00:00+00' AS is_old
  FROM applications
  UNION ALL
  SELECT job_id, candidate_id, false, NULL, recommend_at, recommend_at < DATE '2024-06-01'
  FROM rec_history WHERE candidate_id IS NOT NULL
)
SELECT job_global_id, candidate_id, bool_or(f.applied) AS applied,
       min(applied_at) AS first_applied_at, min(recommend_at) AS first_recommended_on,
       CASE WHEN NOT bool_or(is_old) THEN 'inserted'
            WHEN bool_or(f.applied) = bool_or(f.applied) FILTER (is_old)
             AND min(applied_at) IS NOT DISTINCT FROM min(applied_at) FILTER (is_old)
             AND min(recommend_at) IS NOT DISTINCT FROM min(recommend_at) FILTER (is_old)
            THEN 'unchanged' ELSE 'updated' END AS action
FROM facts f GROUP BY job_global_id, candidate_id
