SELECT timezone('UTC', not_before)::DATE AS send_date, count(*) AS n_sends,
       count(DISTINCT job_global_id) AS n_jobs, count(*) FILTER (pos = last_pos) AS n_jobs_finished,
       min(total - seq - 1) AS n_left
FROM (SELECT *, max(pos) OVER (PARTITION BY job_global_id) AS last_pos, count(*) OVER () AS total
      FROM outbox)
GROUP BY send_date
