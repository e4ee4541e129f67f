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
ap_pages AS (
    SELECT entity_id, page_no, usable, body,
           CASE WHEN usable THEN coalesce(json_extract_string(body, '$.next'), '') = '' END AS last_page
    FROM req WHERE source = 'medium' AND resource = 'article_page'
),
ap_bounds AS (
    SELECT entity_id,
           min(page_no) FILTER (WHERE usable AND last_page) AS cut,
           min(page_no) FILTER (WHERE NOT usable) AS first_bad
    FROM ap_pages GROUP BY entity_id
),
ap_kept AS (
    SELECT p.* FROM ap_pages p JOIN ap_bounds b ON p.entity_id = b.entity_id
    WHERE p.usable AND (b.first_bad IS NULL OR (b.cut IS NOT NULL AND b.first_bad > b.cut))
      AND (b.cut IS NULL OR p.page_no <= b.cut)
),
ap AS (
    SELECT k.entity_id, k.page_no, u.pos, u.article_id
    FROM ap_kept k,
         LATERAL (SELECT unnest(range(len(arr))) AS pos, unnest(arr) AS article_id
                  FROM (SELECT CAST(json_extract(k.body, '$.articles') AS VARCHAR[]) AS arr)) u
),
details AS (
    SELECT entity_id, item_id,
           coalesce(json_extract_string(body, '$.title'), 'Untitled') AS title,
           coalesce(json_extract_string(body, '$.url'), '') AS url,
           CASE WHEN regexp_full_match(json_extract_string(body, '$.published_at'),
                                       '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                THEN try_strptime(json_extract_string(body, '$.published_at'), '%Y-%m-%d %H:%M:%S') END AS published_at,
           make_timestamp(1000 * CASE WHEN regexp_full_match(json_extract_string(body, '$.first_published_at'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(body, '$.first_published_at') AS BIGINT) END) AS first_published_at,
           coalesce(CASE WHEN regexp_full_match(json_extract_string(body, '$.claps'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(body, '$.claps') AS BIGINT) END, 0) AS claps,
           coalesce(CASE WHEN regexp_full_match(json_extract_string(body, '$.voters'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(body, '$.voters') AS BIGINT) END, 0) AS voters,
           coalesce(TRY_CAST(json_extract_string(body, '$.reading_time') AS DOUBLE), 0.0) AS reading_time,
           coalesce(CASE WHEN regexp_full_match(json_extract_string(body, '$.responses_count'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(body, '$.responses_count') AS BIGINT) END, 0) AS responses
    FROM ok WHERE source = 'medium' AND resource = 'article'
),
norm AS (
    SELECT a.entity_id, a.page_no, CAST(a.pos AS INTEGER) AS pos, a.article_id, d.title, d.url, d.published_at,
           d.claps, d.voters, d.reading_time, d.responses,
           CAST(year(d.published_at) AS INTEGER) AS year, CAST(quarter(d.published_at) AS INTEGER) AS quarter
    FROM ap a JOIN details d ON a.entity_id = d.entity_id AND a.article_id = d.item_id
),
content AS (
    SELECT entity_id, item_id, json_extract_string(body, '$.content') AS content
    FROM ok WHERE source = 'medium' AND resource = 'article_content'
)
SELECT n.entity_id, n.page_no, n.pos, n.article_id, c.content
FROM norm n LEFT JOIN content c ON n.entity_id = c.entity_id AND n.article_id = c.item_id
