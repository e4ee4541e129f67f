WITH budget_rows AS (
    SELECT entity_id, arg_min(cells, row_no) AS cells, min(row_no) AS row_no
    FROM budget_sheet WHERE label = 'Annual Budget' GROUP BY entity_id
)
SELECT entity_id, row_no, cells FROM budget_rows
