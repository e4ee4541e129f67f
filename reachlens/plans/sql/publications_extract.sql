WITH pages_ok AS (
    SELECT scholar_id, page_no, arg_max(html, fetched_ts) AS html
    FROM profile_pages WHERE status = 200
    GROUP BY scholar_id, page_no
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
)
SELECT scholar_id, page_no, pos, title, authors, venue, citations, year FROM parsed WHERE reason IS NULL
