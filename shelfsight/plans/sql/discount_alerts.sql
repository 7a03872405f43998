WITH priced AS (
    SELECT *, standard_price_vnd::HUGEINT AS listed, listed - current_price_vnd AS saved FROM master_catalog)
SELECT title, author_name, category, standard_price_vnd, current_price_vnd, saved::BIGINT AS savings_vnd,
    ((2000 * saved + listed) // (2 * listed)) / 10 AS discount_percentage, categorized_at AS deal_spotted_at
FROM priced WHERE least(listed, current_price_vnd) > 0 AND 5 * saved >= listed
