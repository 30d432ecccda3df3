WITH credited AS (
  SELECT job_id, candidate_id, date_trunc('month', recommend_at)::DATE AS month_start,
         coalesce(lower(trim(last(sent_by ORDER BY fetched_at, export_id), ' ')), '') AS sender
  FROM rec_history LEFT JOIN export_entries
    ON job_global_id = job_id AND timezone('UTC', fetched_at)::DATE <= recommend_at
  WHERE candidate_id IS NOT NULL GROUP BY job_id, candidate_id, recommend_at
)
SELECT CASE grouping(sender, month_start) WHEN 0 THEN 'sender_month' WHEN 1 THEN 'sender'
            ELSE 'total' END AS level,
       sender, month_start, count(*) AS n_sends, count(DISTINCT job_id) AS n_jobs,
       count(DISTINCT candidate_id) AS n_candidates
FROM credited GROUP BY ROLLUP (sender, month_start)
