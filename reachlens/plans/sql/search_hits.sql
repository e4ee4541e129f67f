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
hits AS (
    SELECT s.entity_id AS query, CAST(u.pos + 1 AS INTEGER) AS rank, u.article_id
    FROM ok s,
         LATERAL (SELECT unnest(range(len(arr))) AS pos, unnest(arr) AS article_id
                  FROM (SELECT CAST(json_extract(s.body, '$.articles') AS VARCHAR[]) AS arr)) u
    WHERE s.source = 'medium' AND s.resource = 'search' AND u.pos < 20
),
chosen AS (
    SELECT item_id, arg_min(d, entity_id) AS d FROM details d GROUP BY item_id
)
SELECT h.query, h.rank, h.article_id, c.d.title AS title, c.d.url AS url, c.d.published_at AS published_at,
       c.d.claps AS claps, c.d.voters AS voters, c.d.reading_time AS reading_time, c.d.responses AS responses
FROM hits h JOIN chosen c ON h.article_id = c.item_id
