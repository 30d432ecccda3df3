SELECT job_global_id, count(candidate_id) AS n_candidates, count(DISTINCT candidate_id) AS n_distinct,
       n_candidates > 100 AS over_limit, count(DISTINCT a.candidate_id) AS n_applicants,
       count(DISTINCT r.candidate_id) AS n_recommended, count(DISTINCT s.candidate_id) AS n_staff,
       n_distinct - count(DISTINCT u.candidate_id) AS n_unknown
FROM usable_lists LEFT JOIN candidates USING (job_global_id)
LEFT JOIN applicants a USING (job_global_id, candidate_id)
LEFT JOIN recommended r USING (job_global_id, candidate_id)
LEFT JOIN staff_ids s USING (candidate_id)
LEFT JOIN user_ids u USING (candidate_id)
GROUP BY job_global_id
