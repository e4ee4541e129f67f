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
),
n_videos AS (
    SELECT channel_id, videos FROM channel WHERE videos IS NOT NULL
),
pages AS (
    SELECT q.entity_id AS channel_id, q.page_no, q.usable, q.body,
           n.videos,
           CASE WHEN q.usable THEN coalesce(json_extract_string(q.body, '$.nextPageToken'), '') <> '' END AS has_next
    FROM req q JOIN n_videos n ON q.entity_id = n.channel_id
    WHERE q.source = 'youtube' AND q.resource = 'video_page'
),
stats AS (
    SELECT entity_id AS channel_id, item_id AS video_id, usable AS stats_usable,
           CASE WHEN usable THEN coalesce(json_array_length(json_extract(body, '$.items')), 0) > 0
                ELSE false END AS has_items,
           CASE WHEN usable THEN CASE WHEN regexp_full_match(json_extract_string(body, '$.items[0].statistics.viewCount'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(body, '$.items[0].statistics.viewCount') AS BIGINT) END END AS views
    FROM req WHERE source = 'youtube' AND resource = 'video_stats'
),
items AS (
    SELECT p.channel_id, p.page_no, u.pos, u.item ->> '$.id.videoId' AS video_id,
           u.item ->> '$.snippet.publishedAt' AS published_at
    FROM pages p,
         LATERAL (SELECT unnest(range(len(arr))) AS pos, unnest(arr) AS item
                  FROM (SELECT CAST(json_extract(p.body, '$.items') AS JSON[]) AS arr)) u
    WHERE p.usable
),
listed AS (
    SELECT i.*, coalesce(s.has_items, false) AS has_stats, s.stats_usable, s.views
    FROM items i LEFT JOIN stats s ON i.channel_id = s.channel_id AND i.video_id = s.video_id
),
page_counts AS (
    SELECT channel_id, page_no, count(*) FILTER (WHERE has_stats) AS with_stats
    FROM listed GROUP BY channel_id, page_no
),
meta AS (
    SELECT p.channel_id, p.page_no, p.usable, p.has_next, p.videos,
           sum(coalesce(c.with_stats, 0)) OVER (PARTITION BY p.channel_id ORDER BY p.page_no
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seen
    FROM pages p LEFT JOIN page_counts c ON p.channel_id = c.channel_id AND p.page_no = c.page_no
),
bounds AS (
    SELECT channel_id,
           min(page_no) FILTER (WHERE usable AND (NOT has_next OR seen >= videos)) AS cut,
           min(page_no) FILTER (WHERE NOT usable) AS first_bad
    FROM meta GROUP BY channel_id
),
kept_listed AS (
    SELECT l.* FROM listed l JOIN bounds b ON l.channel_id = b.channel_id
    WHERE (b.first_bad IS NULL OR (b.cut IS NOT NULL AND b.first_bad > b.cut))
      AND (b.cut IS NULL OR l.page_no <= b.cut)
),
facts AS (
    SELECT channel_id, page_no, pos, video_id,
           CASE WHEN regexp_full_match(substr(published_at, 1, 4), '[0-9]{4}')
                THEN CAST(substr(published_at, 1, 4) AS INTEGER) END AS year,
           coalesce(views, 0) AS views
    FROM kept_listed WHERE has_stats
),
yearly AS (
    SELECT channel_id, year, CAST(sum(views) AS BIGINT) AS value
    FROM facts WHERE year IS NOT NULL GROUP BY channel_id, year
),
running AS (
    SELECT channel_id, year, value,
           CAST(sum(value) OVER (PARTITION BY channel_id ORDER BY year
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative
    FROM yearly
)
SELECT channel_id, year, value, cumulative FROM running WHERE year >= 2020
