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
)
SELECT f.entity_id AS user_id, CAST(u.pos + 1 AS INTEGER) AS pos, u.follower_id
FROM ok f,
     LATERAL (SELECT unnest(range(len(arr))) AS pos, unnest(arr) AS follower_id
              FROM (SELECT CAST(json_extract(f.body, '$.followers') AS VARCHAR[]) AS arr)) u
WHERE f.source = 'medium' AND f.resource = 'user_followers' AND u.pos < 100
