WITH marked AS (
  SELECT *, epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER run > 60000000 AS resumes
  FROM sends WINDOW run AS (PARTITION BY run_id ORDER BY sent_at)
), numbered AS (
  SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY run_id ORDER BY sent_at) AS session FROM marked
)
SELECT run_id, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS n_sends,
       count(DISTINCT job_global_id) AS n_jobs
FROM numbered GROUP BY run_id, session
