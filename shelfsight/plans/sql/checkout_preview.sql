WITH ticked AS (SELECT title FROM checkout_selection WHERE checked AND title IS NOT NULL)
SELECT title, 'BUY' AS action FROM (FROM ticked EXCEPT SELECT title FROM owned_titles)
UNION ALL
SELECT title, 'RETURN'
FROM ((SELECT title FROM checkout_selection INTERSECT SELECT title FROM owned_titles) EXCEPT FROM ticked)
