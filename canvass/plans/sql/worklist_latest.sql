SELECT *, job_global_id IN (FROM job_ids) AS known FROM worklist
