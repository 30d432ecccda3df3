WITH sent AS (
  SELECT job_global_id, count(http_status) AS n_recorded,
         max(concat_ws(': ', 'no reply from the webhook', error)) FILTER (http_status IS NULL) AS lost
  FROM attempts GROUP BY ALL
), handled AS (
  SELECT job_global_id, CASE WHEN status = 'ok' THEN len(candidate_ids) END AS n_recommended,
         coalesce(n_recorded, 0) AS n_recorded,
         CASE status
           WHEN 'ok' THEN lost
           WHEN 'no_reply' THEN concat_ws(': ', 'no reply from the recommender', r.error)
           WHEN 'http_error' THEN 'the recommender answered ' || r.http_status
           WHEN 'bad_json' THEN 'the response is not JSON'
           WHEN 'not_object' THEN 'the response is not a JSON object'
           WHEN 'bad_list' THEN 'recommended_users is not an array'
           WHEN 'bad_element' THEN 'recommended_users holds something other than objects'
           ELSE 'no response from the recommender' END AS error
  FROM listed LEFT JOIN checked_responses USING (job_global_id)
  LEFT JOIN responses r USING (job_global_id) LEFT JOIN sent USING (job_global_id)
)
SELECT job_global_id, CASE WHEN error IS NULL THEN 'ok' ELSE 'failed' END AS status,
       n_recommended, n_recorded, error
FROM handled
UNION ALL
SELECT job_global_id, 'unknown_job', NULL, 0, NULL
FROM worklist ANTI JOIN job_ids USING (job_global_id)
