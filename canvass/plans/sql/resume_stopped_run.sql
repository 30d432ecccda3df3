SELECT job_global_id, pos, candidate_id, sent_by, name, cc
FROM outbox o
WHERE NOT EXISTS (SELECT 1 FROM receipts r
                  WHERE r.run_id = 'run-20240701' AND r.job_global_id = o.job_global_id
                    AND (r.pos = o.pos OR r.http_status IS NULL))
