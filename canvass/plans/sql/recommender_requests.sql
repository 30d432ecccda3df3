SELECT job_global_id AS global_id,
       coalesce(list(candidate_id ORDER BY candidate_id) FILTER (candidate_id IS NOT NULL), [])
         AS exclude_global_ids,
       100 AS "limit", false AS "similar", 'v1.2' AS version, 100 AS minimum_topk,
       ['Malaysian', ''] AS nationality
FROM listed LEFT JOIN barred USING (job_global_id) GROUP BY job_global_id
