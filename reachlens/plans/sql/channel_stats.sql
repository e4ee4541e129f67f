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
channel AS (
    SELECT entity_id AS channel_id,
           json_extract_string(body, '$.items[0].snippet.title') AS title,
           CASE WHEN regexp_full_match(json_extract_string(body, '$.items[0].statistics.subscriberCount'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(body, '$.items[0].statistics.subscriberCount') AS BIGINT) END AS subscribers,
           CASE WHEN regexp_full_match(json_extract_string(body, '$.items[0].statistics.viewCount'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(body, '$.items[0].statistics.viewCount') AS BIGINT) END AS views,
           CASE WHEN regexp_full_match(json_extract_string(body, '$.items[0].statistics.videoCount'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(body, '$.items[0].statistics.videoCount') AS BIGINT) END AS videos
    FROM ok
    WHERE source = 'youtube' AND resource = 'channel'
      AND coalesce(json_array_length(json_extract(body, '$.items')), 0) > 0
)
SELECT channel_id, title, subscribers, views, videos FROM channel
WHERE subscribers IS NOT NULL AND views IS NOT NULL AND videos IS NOT NULL
