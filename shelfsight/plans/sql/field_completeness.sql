WITH flags AS (
    SELECT (extracted_at AT TIME ZONE 'UTC')::DATE AS observed_day, coalesce(len(keywords), 0) = 0 AS keywords,
        coalesce(COLUMNS(* EXCLUDE (extracted_at, keywords))::VARCHAR, '') = ''
    FROM book_observations)
SELECT observed_day, field_name, count(*) AS row_count, count(*) FILTER (missing) AS missing_count,
    missing_count / row_count AS missing_share
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (observed_day)) INTO NAME field_name VALUE missing)
GROUP BY observed_day, field_name
