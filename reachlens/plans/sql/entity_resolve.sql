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
searched AS (
    SELECT entity_id AS handle, json_extract_string(body, '$.users[0]') AS user_id
    FROM ok WHERE source = 'medium' AND resource = 'user_search'
),
users_ok AS (SELECT entity_id FROM ok WHERE source = 'medium' AND resource = 'user'),
lookup AS (
    SELECT entity_id AS slug, json_extract_string(body, '$.id') AS publication_id
    FROM ok WHERE source = 'medium' AND resource = 'publication_lookup'
),
pubs_ok AS (SELECT entity_id FROM ok WHERE source = 'medium' AND resource = 'publication'),
resolved AS (
    SELECT s.handle,
           CASE WHEN s.user_id IN (SELECT entity_id FROM users_ok) THEN 'user'
                WHEN l.publication_id IN (SELECT entity_id FROM pubs_ok) THEN 'publication' END AS entity_type,
           CASE WHEN s.user_id IN (SELECT entity_id FROM users_ok) THEN s.user_id
                WHEN l.publication_id IN (SELECT entity_id FROM pubs_ok) THEN l.publication_id END AS resolved_id
    FROM searched s
    LEFT JOIN lookup l ON l.slug = replace(replace(s.handle, '@', ''), '-', '_')
)
SELECT handle, entity_type, resolved_id FROM resolved
