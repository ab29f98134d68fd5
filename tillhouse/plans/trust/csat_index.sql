SELECT interaction_ts::DATE AS metric_date, channel,
       count(*) FILTER (mood = 'positive') AS positive_count, count(*) FILTER (mood = 'neutral') AS neutral_count,
       count(*) FILTER (mood = 'negative') AS negative_count,
       avg(CASE mood WHEN 'positive' THEN 100 WHEN 'neutral' THEN 50 ELSE 0 END) AS csat_index
FROM (SELECT *, lower(regexp_replace(sentiment, '^\s+|\s+$', '', 'g')) AS mood FROM support_interactions)
WHERE interaction_ts IS NOT NULL AND mood IN ('positive', 'neutral', 'negative')
GROUP BY ALL
