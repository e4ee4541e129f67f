SELECT entity_id, date, impressions, engagements, followers,
       NOT (impressions IS NULL OR engagements IS NULL OR followers IS NULL) AS accepted,
       CASE WHEN impressions IS NULL OR engagements IS NULL OR followers IS NULL THEN 'missing_measure' END AS reason
FROM social_metrics
