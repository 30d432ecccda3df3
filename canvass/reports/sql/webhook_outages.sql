WITH placed AS (
  SELECT *, row_number() OVER run AS place, lead(sent_at) OVER run AS next_at,
         row_number() OVER (PARTITION BY run_id, accepted ORDER BY sent_at, job_global_id, pos) AS alike
  FROM sends WINDOW run AS (PARTITION BY run_id ORDER BY sent_at, job_global_id, pos)
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY min(place))::INT AS outage_no,
       min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS n_sends,
       count(DISTINCT job_global_id) AS n_jobs, last(next_at ORDER BY place) AS recovered_at
FROM placed WHERE NOT accepted GROUP BY run_id, place - alike HAVING count(*) >= 3
