SELECT job_global_id, count(a.candidate_id) AS n_applicants, count(r.candidate_id) AS n_recommended,
       count(*) FILTER (a.candidate_id = r.candidate_id) AS n_both,
       count(b.candidate_id) FILTER (a.candidate_id IS NULL AND r.candidate_id IS NULL) AS n_staff_only,
       count(b.candidate_id) AS n_excluded,
       coalesce(sum(strlen(b.candidate_id)), 0)::BIGINT AS id_bytes
FROM job_ids LEFT JOIN barred b USING (job_global_id)
LEFT JOIN applicants a USING (job_global_id, candidate_id)
LEFT JOIN recommended r USING (job_global_id, candidate_id)
GROUP BY job_global_id
