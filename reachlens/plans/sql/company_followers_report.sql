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
tracked AS (
    SELECT DISTINCT regexp_replace(company_id, '^[\s\x{000B}\x{001C}-\x{001F}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{001C}-\x{001F}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS company_id FROM company_roster
    WHERE company_id IS NOT NULL AND regexp_replace(company_id, '^[\s\x{000B}\x{001C}-\x{001F}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{001C}-\x{001F}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
),
known AS (
    SELECT t.company_id FROM tracked t
    WHERE t.company_id IN (SELECT entity_id FROM ok WHERE source = 'linkedin' AND resource = 'company')
),
counts AS (
    SELECT entity_id AS company_id, CASE WHEN regexp_full_match(json_extract_string(body, '$.followerCount'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(body, '$.followerCount') AS BIGINT) END AS followers
    FROM ok WHERE source = 'linkedin' AND resource = 'company_followers'
),
labels AS (SELECT * FROM (VALUES ('2020'), ('2021'), ('2022'), ('2023'), ('2024'), ('2025'), ('Totals')) v(year))
SELECT k.company_id, l.year, c.followers, CAST(0 AS BIGINT) AS posts, CAST(0 AS BIGINT) AS engagement
FROM known k JOIN counts c ON k.company_id = c.company_id, labels l
WHERE c.followers IS NOT NULL
