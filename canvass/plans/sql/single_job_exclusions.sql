SELECT * FROM barred WHERE job_global_id = (
  SELECT global_id FROM jobs LEFT JOIN job_applications ON job_id = id
  WHERE global_id IS NOT NULL GROUP BY global_id ORDER BY count(job_id) DESC, global_id LIMIT 1)
