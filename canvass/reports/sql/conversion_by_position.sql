SELECT pos, count(*) AS n_sends, count(*) FILTER (converted) AS n_converted,
       n_converted / n_sends AS conversion_rate,
       sum(n_converted) OVER (ORDER BY pos) / nullif(sum(n_converted) OVER (), 0) AS captured_share
FROM (SELECT pos, EXISTS (
        FROM applications a
        WHERE a.job_global_id = s.job_global_id AND a.candidate_id = s.candidate_id
          AND applied_at > sent_at AND applied_at <= sent_at + INTERVAL 336 HOURS) AS converted
      FROM sends s WHERE accepted)
GROUP BY pos
