WITH squeezed AS (
    SELECT doc_id, regexp_replace(
        regexp_replace(text, '[\t\p{Zs}]*[\n-\r\x1c-\x1e\x85\p{Zl}\p{Zp}][\t-\r\x1c-\x1e\x85\p{Z}]*', chr(10), 'g'),
        '^[\t\n\p{Zs}]+|[\t\n\p{Zs}]+$', '', 'g') AS whole
    FROM documents)
SELECT doc_id, left(whole, 15000) AS compacted, (length(whole) > 15000) IS TRUE AS truncated FROM squeezed
