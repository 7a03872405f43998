WITH RECURSIVE books AS (FROM clean_books JOIN folded_titles USING (title)),
links AS (
    SELECT a.title AS here, b.title AS there FROM books a JOIN books b USING (folded) WHERE folded <> ''
    UNION SELECT a.title, b.title FROM books a JOIN books b USING (author, overview)
        WHERE author NOT IN ('', 'Unknown Author') AND length(overview) >= 20),
reach(title, member) AS (
    SELECT title, title FROM books UNION SELECT title, there FROM reach JOIN links ON here = member)
SELECT title, min(member) AS group_title, count(*) AS group_size FROM reach GROUP BY title
