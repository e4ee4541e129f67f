WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY entity_id
                                 ORDER BY date DESC, followers DESC NULLS LAST,
                                          impressions DESC NULLS LAST, engagements DESC NULLS LAST) AS k
    FROM social_metrics
)
SELECT entity_id, date, followers, impressions, engagements,
       CASE WHEN impressions <> 0 THEN engagements::DOUBLE / impressions::DOUBLE END AS engagement_rate
FROM ranked WHERE k = 1
