WITH RECURSIVE carried AS (
    SELECT *, count(*) OVER (PARTITION BY keyword) AS book_count FROM (SELECT DISTINCT * FROM keyword_mentions)),
links AS (
    SELECT a.keyword AS here, a.book_count, b.keyword AS there
    FROM carried a JOIN carried b ON a.title = b.title AND a.keyword <> b.keyword
    GROUP BY a.keyword, b.keyword, a.book_count, b.book_count
    HAVING count(*) >= 2 AND 5 * count(*) >= a.book_count + b.book_count - count(*)),
reach(keyword, book_count, member) AS (
    FROM links UNION SELECT keyword, reach.book_count, there FROM reach JOIN links ON here = member)
SELECT keyword, book_count, min(member) AS theme, count(*) AS theme_size FROM reach GROUP BY ALL
