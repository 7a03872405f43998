SELECT action, count(*) AS title_count FROM checkout_commit GROUP BY action
