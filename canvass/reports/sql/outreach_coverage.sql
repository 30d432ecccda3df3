WITH people AS (
  SELECT count(job_global_id) AS n_jobs
  FROM user_ids ANTI JOIN staff_ids USING (candidate_id) LEFT JOIN recommended USING (candidate_id)
  GROUP BY candidate_id
)
SELECT n_jobs, count(*) AS n_people,
       sum(count(*)) OVER (ORDER BY n_jobs) / sum(count(*)) OVER () AS people_share,
       sum(sum(n_jobs)) OVER (ORDER BY n_jobs) / nullif(sum(sum(n_jobs)) OVER (), 0) AS contact_share
FROM people GROUP BY n_jobs
