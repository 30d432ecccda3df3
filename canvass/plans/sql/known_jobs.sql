SELECT job_global_id FROM listed
