SELECT job_global_id,
       row_number() OVER (PARTITION BY job_global_id
                          ORDER BY n_shared / n_union DESC, other_job_id)::INT AS pos,
       other_job_id, n_shared, n_shared / n_union AS similarity
FROM job_overlaps WHERE n_shared >= 2 QUALIFY pos <= 10
