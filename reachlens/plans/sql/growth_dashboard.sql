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
follower_counts AS (
    SELECT entity_id AS user_id, CASE WHEN regexp_full_match(json_extract_string(body, '$.followers_count'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(body, '$.followers_count') AS BIGINT) END AS followers
    FROM ok WHERE source = 'medium' AND resource = 'user'
),
authors AS (
    SELECT entity_id AS handle, json_extract_string(body, '$.users[0]') AS user_id
    FROM ok WHERE source = 'medium' AND resource = 'user_search'
      AND json_extract_string(body, '$.users[0]') IS NOT NULL
),
arts AS (
    SELECT a.handle, n.* FROM authors a JOIN norm n ON n.entity_id = a.user_id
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
),
budget_rows AS (
    SELECT entity_id, arg_min(cells, row_no) AS cells, min(row_no) AS row_no
    FROM budget_sheet WHERE label = 'Annual Budget' GROUP BY entity_id
),
read AS (
    SELECT entity_id,  i - 1 AS pos, cells[i] AS cell
    FROM budget_rows, LATERAL (SELECT unnest(range(1, len(cells) + 1)) AS i) g
    WHERE NOT EXISTS (
        SELECT 1 FROM (SELECT unnest(range(1, i + 1)) AS k) kk
        WHERE cells[k] IS NULL OR regexp_full_match(cells[k], '[\s\x{000B}\x{001C}-\x{001F}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
    )
),
bad AS (SELECT DISTINCT entity_id FROM read WHERE NOT regexp_full_match(cell, '[+-]?[0-9]+(\.[0-9]+)?')),
report AS (
    SELECT entity_id, CAST(2020 + pos AS VARCHAR) AS year, CAST(cell AS DECIMAL(18,2)) AS budget
    FROM read WHERE entity_id NOT IN (SELECT entity_id FROM bad)
),
pages_ok AS (
    SELECT scholar_id, page_no, arg_max(html, fetched_ts) AS html
    FROM profile_pages WHERE status = 200
    GROUP BY scholar_id, page_no
),
latest AS (
    SELECT scholar_id, page_no, arg_max({'status': status, 'html': html}, fetched_ts) AS p
    FROM profile_pages GROUP BY scholar_id, page_no
),
latest_ok AS (
    SELECT scholar_id, page_no, p.html AS html FROM latest WHERE p.status = 200
),
entries AS (
    SELECT p.scholar_id, p.page_no, CAST(u.pos AS INTEGER) AS pos, u.e
    FROM pages_ok p,
         LATERAL (SELECT unnest(range(len(arr))) AS pos, unnest(arr) AS e
                  FROM (SELECT regexp_extract_all(p.html, '(?s)<tr\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?gsc_a_tr(?:\s[^"]*)?"[^>]*>(.*?)</tr\s*>', 1) AS arr)) u
),
raw AS (
    SELECT scholar_id, page_no, pos,
           coalesce(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_extract_all(e, '(?s)<a\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?gsc_a_at(?:\s[^"]*)?"[^>]*>(.*?)</a\s*>', 1)[1], '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&amp;', '&'), '') AS title,
           replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_extract_all(e, '(?s)<div\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?gs_gray(?:\s[^"]*)?"[^>]*>(.*?)</div\s*>', 1)[1], '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&amp;', '&') AS line,
           regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_extract_all(e, '(?s)<a\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?gsc_a_ac(?:\s[^"]*)?"[^>]*>(.*?)</a\s*>', 1)[1], '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&amp;', '&'), '^[\s\x{000B}\x{001C}-\x{001F}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{001C}-\x{001F}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS cit,
           regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_extract_all(e, '(?s)<span\b[^>]*\bclass\s*=\s*"(?:[^"]*\s)?gsc_a_h(?:\s[^"]*)?"[^>]*>(.*?)</span\s*>', 1)[1], '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&amp;', '&'), '^[\s\x{000B}\x{001C}-\x{001F}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{001C}-\x{001F}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS yr
    FROM entries
),
parsed AS (
    SELECT scholar_id, page_no, pos, title,
           CASE WHEN len(string_split(line, ' - ')) = 2 THEN string_split(line, ' - ')[1] ELSE line END AS authors,
           CASE WHEN len(string_split(line, ' - ')) = 2 THEN string_split(line, ' - ')[2] ELSE '' END AS venue,
           CASE WHEN cit IS NULL OR cit = '' THEN 0 ELSE CASE WHEN regexp_full_match(cit, '[+-]?[0-9]+') THEN TRY_CAST(cit AS BIGINT) END END AS citations,
           CAST(CASE WHEN yr IS NULL OR yr = '' THEN NULL ELSE CASE WHEN regexp_full_match(yr, '[+-]?[0-9]+') THEN TRY_CAST(yr AS BIGINT) END END AS INTEGER) AS year,
           CASE WHEN line IS NULL THEN 'no_author_line'
                WHEN len(string_split(line, ' - ')) > 2 THEN 'bad_separator'
                WHEN NOT (cit IS NULL OR cit = '') AND NOT regexp_full_match(cit, '[+-]?[0-9]+') THEN 'bad_citations'
                WHEN NOT (yr IS NULL OR yr = '') AND NOT regexp_full_match(yr, '[+-]?[0-9]+') THEN 'bad_year'
           END AS reason
    FROM raw
),
counts_latest AS (
    SELECT l.scholar_id, l.page_no, l.p.status AS status,
           coalesce((SELECT count(*) FROM parsed x JOIN latest_ok lo
                        ON lo.scholar_id = x.scholar_id AND lo.page_no = x.page_no
                     WHERE x.scholar_id = l.scholar_id AND x.page_no = l.page_no
                       AND x.reason IS NULL AND x.year >= 2020), 0) AS kept_entries
    FROM latest l
),
cut AS (
    SELECT scholar_id, min(page_no) FILTER (WHERE status <> 200 OR kept_entries = 0) AS stop_at
    FROM counts_latest GROUP BY scholar_id
),
kept_pages AS (
    SELECT c.scholar_id, c.page_no FROM counts_latest c JOIN cut USING (scholar_id)
    WHERE cut.stop_at IS NULL OR c.page_no < cut.stop_at
),
ids AS (
    SELECT row_no, name, segment,
           split_part(substr(google_scholar, strpos(google_scholar, 'user=') + 5), '&', 1) AS scholar_id
    FROM scholar_sheet WHERE strpos(google_scholar, 'user=') > 0
),
pubs AS (
    SELECT i.row_no, i.scholar_id, x.page_no, x.pos, i.name AS researcher_name, i.segment AS researcher_segment,
           x.title, x.authors, x.venue, x.citations, x.year, make_date(x.year, 1, 1) AS date
    FROM ids i
    JOIN parsed x ON x.scholar_id = i.scholar_id
    JOIN kept_pages k ON k.scholar_id = x.scholar_id AND k.page_no = x.page_no
    WHERE x.reason IS NULL AND x.year >= 2020
),
seg AS (
    SELECT CASE WHEN starts_with(lower(regexp_replace(researcher_segment, '^[\s\x{000B}\x{001C}-\x{001F}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{001C}-\x{001F}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'rgl_') THEN 'lead'
                WHEN starts_with(lower(regexp_replace(researcher_segment, '^[\s\x{000B}\x{001C}-\x{001F}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{001C}-\x{001F}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'or_') THEN 'other' END AS "group",
           year, citations
    FROM pubs
),
segs AS (
    SELECT "group", year, count(*) AS publications, CAST(sum(citations) AS BIGINT) AS citations
    FROM seg WHERE "group" IS NOT NULL GROUP BY "group", year
),
report_years AS (
    SELECT y.y AS year, coalesce(sum(a.claps), 0) AS claps
    FROM (SELECT DISTINCT handle FROM arts) w CROSS JOIN range(2019, 2026) y(y)
    LEFT JOIN arts a ON a.handle = w.handle AND a.year = y.y
    GROUP BY y.y
),
series AS (
    SELECT 'lead_publications' AS series, year, CAST(publications AS DECIMAL(20,2)) AS value FROM segs WHERE "group" = 'lead'
    UNION ALL
    SELECT 'lead_citations', year, CAST(citations AS DECIMAL(20,2)) FROM segs WHERE "group" = 'lead'
    UNION ALL
    SELECT 'combined_publications', year, CAST(sum(publications) AS DECIMAL(20,2)) FROM segs GROUP BY year
    UNION ALL
    SELECT 'combined_citations', year, CAST(sum(citations) AS DECIMAL(20,2)) FROM segs GROUP BY year
    UNION ALL
    SELECT 'views', year, CAST(sum(views) AS DECIMAL(20,2)) FROM facts WHERE year IS NOT NULL GROUP BY year
    UNION ALL
    SELECT 'claps', CAST(year AS INTEGER), CAST(claps AS DECIMAL(20,2)) FROM report_years
    UNION ALL
    SELECT 'attendees', CAST(year(start_ts) AS INTEGER), CAST(sum(attendees) AS DECIMAL(20,2))
    FROM flat WHERE start_ts IS NOT NULL GROUP BY year(start_ts)
    UNION ALL
    SELECT 'budget', CAST(year AS INTEGER), CAST(round(sum(budget) / 1000000, 2) AS DECIMAL(20,2))
    FROM report GROUP BY year
),
running AS (
    SELECT series, CAST(year AS INTEGER) AS year, value,
           CAST(sum(value) OVER (PARTITION BY series ORDER BY year
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS cumulative
    FROM series
)
SELECT series, year, value, cumulative FROM running WHERE year >= 2020
