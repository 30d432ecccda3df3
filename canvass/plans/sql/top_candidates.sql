SELECT job_global_id,
       coalesce(list(candidate_id ORDER BY pos) FILTER (pos IS NOT NULL), []) AS candidate_ids,
       count(pos)::INT AS n_candidates, arg_max(score, pos) AS cutoff_score
FROM job_ids LEFT JOIN (FROM contactable WHERE pos <= 100) USING (job_global_id)
GROUP BY job_global_id
