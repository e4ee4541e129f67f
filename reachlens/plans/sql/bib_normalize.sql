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
profiles AS (
    SELECT r.row_no, r.scholar_id, r.name, r.role,
           coalesce(CASE WHEN regexp_full_match(json_extract_string(a.body, '$.citedby'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(a.body, '$.citedby') AS BIGINT) END, 0) AS citedby,
           coalesce(CASE WHEN regexp_full_match(json_extract_string(a.body, '$.hindex'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(a.body, '$.hindex') AS BIGINT) END, 0) AS hindex,
           coalesce(CASE WHEN regexp_full_match(json_extract_string(a.body, '$.i10index'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(a.body, '$.i10index') AS BIGINT) END, 0) AS i10index
    FROM researcher_roster r
    JOIN ok a ON a.source = 'scholar' AND a.resource = 'author' AND a.entity_id = r.scholar_id
),
first_pubs AS (
    SELECT a.entity_id AS scholar_id, CAST(u.pos AS INTEGER) AS pos,
           CASE WHEN regexp_full_match(u.p ->> '$.num_citations', '[+-]?[0-9]+') THEN TRY_CAST(u.p ->> '$.num_citations' AS BIGINT) END AS num_citations,
           (u.p -> '$.bib') IS NULL OR json_type(u.p -> '$.bib') = 'NULL' AS bib_missing,
           u.p ->> '$.bib.title' AS title, u.p ->> '$.bib.author' AS author,
           u.p ->> '$.bib.pub_year' AS pub_year, u.p ->> '$.bib.venue' AS venue
    FROM ok a,
         LATERAL (SELECT unnest(range(len(arr))) AS pos, unnest(arr) AS p
                  FROM (SELECT CAST(json_extract(a.body, '$.publications') AS JSON[]) AS arr)) u
    WHERE a.source = 'scholar' AND a.resource = 'author' AND u.pos < 10
),
bib AS (
    SELECT scholar_id, pos, coalesce(title, '') AS title,
           CASE WHEN author IS NULL OR author = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(author, ' and ') END AS authors,
           CAST(coalesce(CASE WHEN regexp_full_match(pub_year, '[+-]?[0-9]+') THEN TRY_CAST(pub_year AS BIGINT) END, 0) AS INTEGER) AS year,
           coalesce(num_citations, 0) AS citations,
           coalesce(venue, '') AS venue
    FROM first_pubs
    WHERE NOT bib_missing AND (pub_year IS NULL OR regexp_full_match(pub_year, '[+-]?[0-9]+'))
),
counted AS (
    SELECT p.*, coalesce(b.n, 0) AS n_publications, coalesce(b.c, 0) AS pub_citations
    FROM profiles p
    LEFT JOIN (SELECT scholar_id, count(*) AS n, sum(citations) AS c FROM bib GROUP BY scholar_id) b
      ON p.scholar_id = b.scholar_id
)
SELECT scholar_id, pos, title, authors, year, citations, venue FROM bib
