WITH market AS (FROM folded_titles SEMI JOIN clean_books USING (title)),
held AS (FROM folded_titles ANTI JOIN clean_books USING (title)),
-- The distance function counts bytes, so the letters of each pair are first mapped to single bytes.
pairs AS (
    SELECT held.title AS held_title, market.title AS market_title, held.folded AS a, market.folded AS b,
        array_to_string(list_distinct(string_split(a || b, '')), '') AS letters
    FROM held JOIN market ON abs(length(held.folded) - length(market.folded)) <= 2
    WHERE least(length(a), length(b)) >= 8 AND levenshtein(a, b) <= 8),
measured AS (
    SELECT *, array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes,
        levenshtein(translate(a, letters, bytes), translate(b, letters, bytes))::INT AS edit_distance
    FROM pairs)
SELECT held_title, market_title, edit_distance FROM measured WHERE edit_distance <= 2
