WITH first_pages AS (
    SELECT scholar_id, arg_max(html, fetched_ts) AS html
    FROM profile_pages WHERE status = 200 AND page_no = 0
    GROUP BY scholar_id
),
metric_rows AS (
    SELECT scholar_id,
           list_filter(regexp_extract_all(regexp_extract_all(html, '(?s)<table\b[^>]*\bid\s*=\s*"gsc_rsb_st"[^>]*>(.*?)</table\s*>', 1)[1], '(?s)<tr\b[^>]*>(.*?)</tr\s*>', 1),
                       lambda r: strpos(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(r, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&amp;', '&'), 'h-index') > 0) AS rows
    FROM first_pages
),
cells AS (
    SELECT scholar_id, regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_extract_all(rows[1], '(?s)<td\b[^>]*>(.*?)</td\s*>', 1)[2], '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&amp;', '&'), '^[\s\x{000B}\x{001C}-\x{001F}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{001C}-\x{001F}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS v FROM metric_rows
)
SELECT scholar_id, coalesce(CASE WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN TRY_CAST(v AS BIGINT) END, 0) AS h_index FROM cells
