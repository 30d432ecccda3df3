SELECT job_global_id, to_json({
         'global_id': job_global_id,
         'exclude_global_ids':
           coalesce(list(candidate_id ORDER BY candidate_id) FILTER (candidate_id IS NOT NULL), []),
         'limit': 100, 'similar': false, 'version': 'v1.2', 'minimum_topk': 100,
         'nationality': ['Malaysian', '']})::VARCHAR AS body
FROM listed LEFT JOIN barred USING (job_global_id) GROUP BY job_global_id
