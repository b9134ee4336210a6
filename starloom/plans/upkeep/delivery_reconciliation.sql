SELECT user_id, coalesce(r.n, 0) AS accepted_responses, coalesce(m.n, 0) AS messages,
       s.user_id IS NOT NULL AS is_stored,
       CASE WHEN is_stored THEN 'stored' WHEN messages > 0 THEN 'published' ELSE 'fetched' END AS delivery_stage,
       greatest(r.seen, m.seen) AS last_seen
FROM (
    SELECT user_id, count(*) AS n, max(fetched_at) AS seen FROM first_profiles WHERE reject_reason IS NULL GROUP BY ALL
) r
FULL JOIN (SELECT user_id, count(*) AS n, max(msg_timestamp) AS seen FROM user_messages GROUP BY ALL) m USING (user_id)
FULL JOIN stored_user s USING (user_id)
