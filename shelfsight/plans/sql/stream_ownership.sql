SELECT DISTINCT ON (title) title, action AS last_action, action_at AS last_action_at, (action = 'BUY') IS TRUE AS owned
FROM purchase_ledger
WHERE title IS NOT NULL
ORDER BY action_at DESC, action DESC
