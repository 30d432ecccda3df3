SELECT job_global_id, candidate_id,
       EXISTS (FROM applicants a WHERE a = b) AS applied,
       EXISTS (FROM recommended r WHERE r = b) AS recommended,
       candidate_id IN (FROM staff_ids) AS is_staff
FROM barred b SEMI JOIN listed USING (job_global_id)
