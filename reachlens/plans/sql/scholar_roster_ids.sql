SELECT row_no, name, segment,
       split_part(substr(google_scholar, strpos(google_scholar, 'user=') + 5), '&', 1) AS scholar_id
FROM scholar_sheet
WHERE strpos(google_scholar, 'user=') > 0
