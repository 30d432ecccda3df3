SELECT job_global_id, page_no, list(candidate_id ORDER BY candidate_id) AS exclude_global_ids
FROM (SELECT *, (row_number() OVER (PARTITION BY job_global_id ORDER BY candidate_id) + 499) // 500
                AS page_no
      FROM barred SEMI JOIN listed USING (job_global_id))
GROUP BY ALL
