WITH buys AS (
    SELECT DISTINCT title, action_at FROM purchase_ledger
    WHERE action = 'BUY' AND title IS NOT NULL AND action_at IS NOT NULL),
points AS (
    SELECT DISTINCT ON (title, extracted_at) * FROM priced_readings
    ORDER BY current_price_vnd DESC, standard_price_vnd DESC)
SELECT buys.title, action_at, extracted_at AS priced_at, current_price_vnd AS price_vnd,
    CASE WHEN standard_price_vnd > price_vnd THEN standard_price_vnd - price_vnd WHEN price_vnd > 0 THEN 0 END
        AS savings_vnd
FROM buys ASOF LEFT JOIN points ON buys.title = points.title AND action_at >= extracted_at
