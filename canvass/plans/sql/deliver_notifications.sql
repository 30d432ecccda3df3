SELECT * FROM attempts SEMI JOIN listed USING (job_global_id)
