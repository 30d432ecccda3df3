WITH
-- Jobs, people and who is excluded
job_ids AS (SELECT DISTINCT global_id AS job_global_id FROM jobs WHERE global_id IS NOT NULL),
user_ids AS (SELECT DISTINCT global_id AS candidate_id FROM users WHERE global_id IS NOT NULL),
staff_ids AS (
  SELECT DISTINCT user_global_id AS candidate_id FROM staff WHERE user_global_id IS NOT NULL
),
worklist AS (
  SELECT global_id AS job_global_id, min(row_no) AS job_pos, count(*) AS n_rows,
         arg_max(coalesce(sent_by, ''), row_no) AS sent_by,
         arg_max(coalesce(name, ''), row_no) AS name,
         arg_max(coalesce(additional_cc, ''), row_no) AS cc
  FROM worklist_rows WHERE global_id IS NOT NULL GROUP BY global_id
),
listed AS (SELECT * FROM worklist SEMI JOIN job_ids USING (job_global_id)),
applications AS (
  SELECT j.global_id AS job_global_id, u.global_id AS candidate_id, a.applied_at, a.loaded_at
  FROM job_applications a JOIN jobs j ON j.id = a.job_id JOIN users u ON u.id = a.user_id
  WHERE j.global_id IS NOT NULL AND u.global_id IS NOT NULL
),
applicants AS (SELECT DISTINCT job_global_id, candidate_id FROM applications),
recommended AS (
  SELECT DISTINCT job_id AS job_global_id, candidate_id
  FROM rec_history WHERE candidate_id IS NOT NULL
),
barred AS (
  SELECT * FROM applicants
  UNION SELECT * FROM recommended
  UNION SELECT job_global_id, unnest((SELECT list(candidate_id) FROM staff_ids)) FROM job_ids
),

-- Scores
usable_scores AS (
  SELECT * FROM scores
  WHERE job_global_id IS NOT NULL AND candidate_id IS NOT NULL AND isfinite(score)
),
best_scores AS (
  SELECT job_global_id, candidate_id, max(score) AS score FROM usable_scores GROUP BY ALL
),
eligible AS (
  SELECT job_global_id, candidate_id, max(score) AS score
  FROM usable_scores WHERE nationality IN ('Malaysian', '') GROUP BY ALL
),
contactable AS (
  SELECT *, row_number() OVER (PARTITION BY job_global_id ORDER BY score DESC, candidate_id)::INT AS pos
  FROM eligible ANTI JOIN barred USING (job_global_id, candidate_id)
),

-- Sheets
export_documents AS (
  SELECT export_id, sheet_id, fetched_at, CASE WHEN json_valid(body) THEN body::JSON END AS document
  FROM sheet_exports
),
export_grids AS (
  SELECT export_id, sheet_id, fetched_at,
         CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN NULL
              WHEN coalesce(json_type(document, '$.values'), 'NULL') = 'NULL' THEN []
              WHEN json_type(document, '$.values') = 'ARRAY'
               AND list_has_all(['ARRAY'], json_type(document, '$.values[*]'))
              THEN from_json(document -> '$.values', '[["VARCHAR"]]') END AS grid
  FROM export_documents
),
export_defects AS (
  SELECT *,
         [cell FOR cell IN ['global_id', 'sent_by', 'name', 'additional_cc']
               IF len(grid) > 0 AND list_position(grid[1], cell) IS NULL] AS missing_columns,
         list_position([len(cells) < list_position(grid[1], 'global_id') FOR cells IN grid[2:]], true)
           AS first_short_row
  FROM export_grids
),
checked_exports AS (
  SELECT *, CASE WHEN grid IS NULL THEN 'bad_json' WHEN len(grid) = 0 THEN 'no_values'
                 WHEN len(missing_columns) > 0 THEN 'missing_column'
                 WHEN first_short_row IS NOT NULL THEN 'short_row' ELSE 'ok' END AS status
  FROM export_defects
),
valid_exports AS (SELECT * FROM checked_exports WHERE status = 'ok'),
export_rows AS (
  SELECT export_id, sheet_id, fetched_at, row_no,
         cells[list_position(header, 'global_id')] AS job_global_id,
         coalesce(cells[list_position(header, 'sent_by')], '') AS sent_by,
         coalesce(cells[list_position(header, 'name')], '') AS name,
         coalesce(cells[list_position(header, 'additional_cc')], '') AS cc
  FROM (SELECT export_id, sheet_id, fetched_at, grid[1] AS header,
               unnest(grid[2:]) AS cells, unnest(range(1, len(grid))) AS row_no
        FROM valid_exports)
),
export_entries AS (
  SELECT export_id, sheet_id, fetched_at, job_global_id, min(row_no) AS job_pos,
         arg_max(sent_by, row_no) AS sent_by, arg_max(name, row_no) AS name,
         arg_max(cc, row_no) AS cc
  FROM export_rows WHERE job_global_id IS NOT NULL GROUP BY ALL
),
current_entries AS (
  SELECT * FROM export_entries WHERE export_id IN (
    SELECT first(export_id ORDER BY fetched_at DESC, export_id DESC)
    FROM valid_exports GROUP BY sheet_id)
),

-- Responses and what is sent
response_documents AS (
  SELECT job_global_id, http_status, CASE WHEN json_valid(body) THEN body::JSON END AS document
  FROM responses
),
checked_responses AS (
  SELECT job_global_id,
         CASE WHEN http_status IS NULL THEN 'no_reply' WHEN http_status >= 400 THEN 'http_error'
              WHEN document IS NULL THEN 'bad_json'
              WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
              WHEN json_type(document, '$.recommended_users') <> 'ARRAY' THEN 'bad_list'
              WHEN NOT list_has_all(['OBJECT'], json_type(document, '$.recommended_users[*]'))
              THEN 'bad_element' ELSE 'ok' END AS status,
         len(json_extract(document, '$.recommended_users[*]')) AS n_entries,
         [id ->> '$' FOR id IN json_extract(document, '$.recommended_users[*].global_id')
          IF id::VARCHAR NOT IN ('null', '""', '0', '0.0', '-0.0', 'false', '[]', '{}')]
           AS candidate_ids
  FROM response_documents
),
usable_lists AS (SELECT job_global_id, candidate_ids FROM checked_responses WHERE status = 'ok'),
candidates AS (
  SELECT job_global_id, generate_subscripts(candidate_ids, 1)::INT AS pos,
         unnest(candidate_ids) AS candidate_id
  FROM usable_lists
),
outbox AS (
  SELECT *, row_number() OVER (ORDER BY job_pos, pos) - 1 AS seq,
         TIMESTAMPTZ '2024-07-01 09:00:00+00' + to_seconds(10 * seq) AS not_before
  FROM candidates JOIN listed USING (job_global_id)
),
lost_pairs AS (SELECT * FROM webhook_faults WHERE http_status IS NULL),
attempts AS (
  SELECT c.*, CASE WHEN f.candidate_id IS NULL THEN 200 ELSE f.http_status END AS http_status, f.error
  FROM candidates c LEFT JOIN webhook_faults f USING (job_global_id, candidate_id)
  WHERE NOT EXISTS (SELECT 1 FROM candidates e JOIN lost_pairs USING (job_global_id, candidate_id)
                    WHERE e.job_global_id = c.job_global_id AND e.pos < c.pos)
),
hop_chains AS (
  SELECT job_global_id, candidate_id, least(last_hop, 31)::INT AS n_posts,
         coalesce(sum(took_ms) FILTER (hop <= last_hop), 0)::BIGINT AS took_ms,
         CASE WHEN bool_or(hop = last_hop) THEN any_value(h.http_status) FILTER (hop = last_hop)
              WHEN last_hop <= 31 THEN 200 END AS http_status,
         CASE WHEN last_hop > 31 THEN 'redirected more than 30 times'
              WHEN bool_or(hop = last_hop AND h.http_status IS NULL) THEN 'transport error' END AS error
  FROM (SELECT *, list_min([n FOR n IN range(1, 33) IF list_position(redirected, n) IS NULL]) AS last_hop
        FROM (SELECT *, list(hop) FILTER (http_status IN (307, 308))
                          OVER (PARTITION BY job_global_id, candidate_id) AS redirected
              FROM webhook_hops WHERE hop BETWEEN 1 AND 31)) h
  GROUP BY job_global_id, candidate_id, last_hop
),
recorded_from_scores AS (
  SELECT * FROM contactable c JOIN listed USING (job_global_id)
  WHERE pos <= 100
    AND NOT EXISTS (SELECT 1 FROM contactable e JOIN lost_pairs USING (job_global_id, candidate_id)
                    WHERE e.job_global_id = c.job_global_id AND e.pos <= c.pos)
),

-- The send log and what came of it
sends AS (
  SELECT *, coalesce(http_status BETWEEN 200 AND 299, false) AS accepted,
         make_timestamp(min(epoch_us(sent_at)) OVER (PARTITION BY run_id))::DATE AS run_date
  FROM (SELECT DISTINCT * FROM receipts)
),
lags AS (
  SELECT job_global_id, candidate_id, recommended_on, applied_on - recommended_on AS lag
  FROM (SELECT job_id AS job_global_id, candidate_id, min(recommend_at) AS recommended_on
        FROM rec_history WHERE candidate_id IS NOT NULL GROUP BY ALL)
  LEFT JOIN (SELECT job_global_id, candidate_id,
                    make_timestamp(min(epoch_us(applied_at)))::DATE AS applied_on
             FROM applications GROUP BY ALL) USING (job_global_id, candidate_id)
),

-- Jobs that share applicants
job_sizes AS (SELECT job_global_id, count(*) AS n FROM applicants GROUP BY ALL),
job_overlaps AS (
  SELECT a.job_global_id, b.job_global_id AS other_job_id, count(*) AS n_shared,
         any_value(a.n) + any_value(b.n) - count(*) AS n_union
  FROM (FROM applicants JOIN job_sizes USING (job_global_id)) a
  JOIN (FROM applicants JOIN job_sizes USING (job_global_id)) b USING (candidate_id)
  WHERE a.job_global_id <> b.job_global_id GROUP BY ALL
)
