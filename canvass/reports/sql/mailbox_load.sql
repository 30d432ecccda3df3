WITH boxes AS (
  SELECT job_global_id, lower(trim(sent_by, ' ')) AS mailbox, 'sender' AS kind FROM listed
  UNION
  SELECT job_global_id, lower(trim(unnest(string_split_regex(cc, '[,;]')), ' ')), 'cc' FROM listed
)
SELECT mailbox, kind, count(DISTINCT job_global_id) AS n_jobs, count(pos) AS n_notifications
FROM boxes LEFT JOIN candidates USING (job_global_id) WHERE mailbox <> '' GROUP BY ALL
