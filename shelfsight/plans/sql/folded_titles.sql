SELECT title, trim(regexp_replace(
    replace(lower(strip_accents(title)), 'đ', 'd'), '[\t-\r\x85\p{Z}]+', ' ', 'g'), ' ') AS folded
FROM (SELECT title FROM book_observations UNION SELECT title FROM library_holdings)
