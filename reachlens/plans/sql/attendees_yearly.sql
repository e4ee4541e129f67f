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
ev_pages AS (
    SELECT entity_id AS org_id, page_no, usable, body,
           CASE WHEN usable THEN json_extract(body, '$.pagination.has_more_items') = 'false'::JSON END AS last_page
    FROM req WHERE source = 'eventbrite' AND resource = 'event_page'
),
ev_bounds AS (
    SELECT org_id,
           min(page_no) FILTER (WHERE usable AND coalesce(last_page, false)) AS cut,
           min(page_no) FILTER (WHERE NOT usable) AS first_bad
    FROM ev_pages GROUP BY org_id
),
ev_kept AS (
    SELECT p.* FROM ev_pages p JOIN ev_bounds b ON p.org_id = b.org_id
    WHERE p.usable AND (b.first_bad IS NULL OR (b.cut IS NOT NULL AND b.first_bad > b.cut))
      AND (b.cut IS NULL OR p.page_no <= b.cut)
),
ev AS (
    SELECT k.org_id, k.page_no, CAST(u.pos AS INTEGER) AS pos, u.e
    FROM ev_kept k,
         LATERAL (SELECT unnest(range(len(arr))) AS pos, unnest(arr) AS e
                  FROM (SELECT CAST(json_extract(k.body, '$.events') AS JSON[]) AS arr)) u
),
flat AS (
    SELECT org_id, page_no, pos, e ->> '$.id' AS event_id, e ->> '$.name.text' AS name,
           TRY_CAST(e ->> '$.start.utc' AS TIMESTAMPTZ) AS start_ts,
           strftime(TRY_CAST(e ->> '$.start.utc' AS TIMESTAMPTZ), '%Y-%m-%d %H:%M:%S') AS date,
           coalesce(CASE WHEN regexp_full_match(e ->> '$.ticket_classes[0].quantity_sold', '[+-]?[0-9]+') THEN TRY_CAST(e ->> '$.ticket_classes[0].quantity_sold' AS BIGINT) END, 0) AS attendees,
           coalesce(e ->> '$.venue.name', '') AS venue,
           e ->> '$.status' AS status,
           CASE WHEN regexp_full_match(e ->> '$.capacity', '[+-]?[0-9]+') THEN TRY_CAST(e ->> '$.capacity' AS BIGINT) END AS capacity,
           e ->> '$.description.text' AS description
    FROM ev
)
SELECT org_id, CAST(year(start_ts) AS INTEGER) AS year, count(*) AS events, CAST(sum(attendees) AS BIGINT) AS attendees
FROM flat WHERE start_ts IS NOT NULL GROUP BY org_id, year(start_ts)
