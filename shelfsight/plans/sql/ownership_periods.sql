WITH actions AS (
    SELECT title, action_at, max(action) AS action, (max(action) = 'BUY') IS TRUE AS is_buy
    FROM purchase_ledger WHERE title IS NOT NULL AND action_at IS NOT NULL GROUP BY title, action_at),
numbered AS (
    SELECT *, sum((NOT is_buy)::INT) OVER (PARTITION BY title ORDER BY action_at DESC) AS period FROM actions)
SELECT title, min(action_at) AS owned_from, max(action_at) FILTER (NOT is_buy) AS owned_until,
    max(action) FILTER (NOT is_buy) AS ended_by, count(*) FILTER (is_buy) AS buy_events
FROM numbered GROUP BY title, period HAVING buy_events > 0
