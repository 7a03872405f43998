WITH labels AS (SELECT *, count(*) OVER (PARTITION BY book_id) AS label_rows FROM book_categories),
issues AS (
    SELECT book_id, 'orphan' AS issue, label_rows FROM labels ANTI JOIN master_catalog USING (book_id)
    UNION SELECT book_id, 'conflict', count(*) FROM labels GROUP BY book_id HAVING count(DISTINCT udc_code) > 1
    UNION SELECT book_id, 'unknown_code', label_rows FROM labels ANTI JOIN subject_classes USING (udc_code)
    UNION SELECT book_id, 'other_name', label_rows FROM labels JOIN subject_classes USING (udc_code)
        WHERE labels.udc_name IS DISTINCT FROM (subject_classes.udc_name))
FROM issues WHERE book_id IS NOT NULL
