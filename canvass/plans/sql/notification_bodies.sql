SELECT job_global_id, pos,
       to_json({'candidate_ids': candidate_id, 'job_global_id': job_global_id,
                'sent_by': sent_by, 'name': name, 'cc': cc})::VARCHAR AS body
FROM outbox
