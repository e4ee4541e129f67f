WITH newest AS (
    SELECT source, resource, entity_id, max(snapshot_ts) AS snapshot_ts
    FROM responses
    GROUP BY source, resource, entity_id
),
final AS (
    SELECT r.source, r.resource, r.entity_id, r.item_id, r.page_no, r.snapshot_ts,
           arg_max({'status': r.status, 'body': r.body}, r.attempt) AS f
    FROM responses r
    JOIN newest n
      ON r.source = n.source AND r.resource = n.resource
     AND r.entity_id = n.entity_id AND r.snapshot_ts = n.snapshot_ts
    GROUP BY r.source, r.resource, r.entity_id, r.item_id, r.page_no, r.snapshot_ts
),
req AS (
    SELECT source, resource, entity_id, item_id, page_no, snapshot_ts,
           f.status AS status, f.body AS body,
           coalesce(f.status = 200 AND json_valid(f.body)
                    AND try(json_type(f.body)) = 'OBJECT', false) AS usable
    FROM final
),
ok AS (
    SELECT * FROM req WHERE usable
),
follower_counts AS (
    SELECT entity_id AS user_id, CASE WHEN regexp_full_match(json_extract_string(body, '$.followers_count'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(body, '$.followers_count') AS BIGINT) END AS followers
    FROM ok WHERE source = 'medium' AND resource = 'user'
),
users AS (
    SELECT DISTINCT json_extract_string(body, '$.users[0]') AS user_id
    FROM ok WHERE source = 'medium' AND resource = 'user_search'
)
SELECT u.user_id, coalesce(f.followers, 0) AS followers
FROM users u LEFT JOIN follower_counts f ON u.user_id = f.user_id
WHERE u.user_id IS NOT NULL
