WITH runs AS (
  SELECT run_id, min(sent_at) AS started_at, max(sent_at) AS ended_at,
         count(DISTINCT job_global_id) AS n_jobs, count(DISTINCT candidate_id) AS n_candidates,
         count(*) AS n_sends, count(*) FILTER (accepted) AS n_accepted,
         count(http_status) FILTER (NOT accepted) AS n_rejected,
         count(*) - count(http_status) AS n_lost
  FROM sends GROUP BY run_id
)
SELECT *, (SELECT count(*) FROM runs o WHERE o.run_id <> r.run_id
           AND o.started_at <= r.ended_at AND o.ended_at >= r.started_at) AS n_overlapping
FROM runs r
