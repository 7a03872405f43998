WITH marked AS (
    SELECT *, business_recommendation AS whole, strpos(whole, 'REASON:') AS marker,
        '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$' AS padding
    FROM market_insights)
SELECT insight_id, analyzed_at, strftime(analyzed_at AT TIME ZONE 'UTC', '%B %d, %Y - %H:%M UTC') AS date_label,
    if(marker > 0, regexp_replace(replace(whole[:marker - 1], 'BUY:', ''), padding, '', 'g'), whole) AS action_text,
    if(marker > 0, regexp_replace(whole[marker + 7:], padding, '', 'g'), NULL) AS reason_text
FROM marked
