SELECT udc_code, udc_name, count(book_id) AS book_count
FROM subject_classes LEFT JOIN master_catalog USING (udc_code)
GROUP BY ALL
