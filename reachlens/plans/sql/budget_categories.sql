WITH cats AS (
    SELECT entity_id, label, arg_min(cells, row_no) AS cells
    FROM budget_sheet
    WHERE label IN ('Research', 'Events', 'Operations', 'Personnel', 'Outreach', 'Other')
    GROUP BY entity_id, label
),
read AS (
    SELECT entity_id, label, i - 1 AS pos, cells[i] AS cell
    FROM cats, LATERAL (SELECT unnest(range(1, len(cells) + 1)) AS i) g
    WHERE NOT EXISTS (
        SELECT 1 FROM (SELECT unnest(range(1, i + 1)) AS k) kk
        WHERE cells[k] IS NULL OR regexp_full_match(cells[k], '[\s\x{000B}\x{001C}-\x{001F}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
    )
)
SELECT entity_id, CAST(2020 + pos AS INTEGER) AS year, label AS category, CAST(cell AS DECIMAL(18,2)) AS amount
FROM read WHERE regexp_full_match(cell, '[+-]?[0-9]+(\.[0-9]+)?')
