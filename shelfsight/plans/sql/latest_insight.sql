SELECT analyzed_at, * EXCLUDE (analyzed_at, insight_id)
FROM market_insights
QUALIFY 1 = row_number() OVER (
    ORDER BY analyzed_at DESC, insight_id DESC, business_recommendation DESC, trending_categories DESC)
