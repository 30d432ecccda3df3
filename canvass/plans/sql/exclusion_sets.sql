SELECT job_global_id,
       coalesce(list(candidate_id ORDER BY candidate_id) FILTER (candidate_id IS NOT NULL), [])
         AS exclude_global_ids,
       count(candidate_id) AS n_excluded
FROM listed LEFT JOIN barred USING (job_global_id) GROUP BY job_global_id
