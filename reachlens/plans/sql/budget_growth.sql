WITH budget_rows AS (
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
)
SELECT r.entity_id, CAST(r.year AS INTEGER) AS year, r.budget AS total,
       CASE WHEN p.budget <> 0 THEN CAST((r.budget - p.budget) / p.budget AS DOUBLE) END AS growth
FROM report r LEFT JOIN report p ON p.entity_id = r.entity_id AND CAST(p.year AS INTEGER) = CAST(r.year AS INTEGER) - 1
