WITH sites AS (SELECT site_name, try_cast(config_json AS JSON) AS config FROM shop_sites),
seeds AS (
    SELECT *, unnest(json_extract(config, '$.seed_urls[*]')) AS seed FROM sites
    WHERE json_type(config, '$.domain') = 'VARCHAR' AND json_type(config, '$.selectors.book_link') = 'VARCHAR')
SELECT DISTINCT site_name, seed ->> '$' AS seed_url, config ->> '$.domain' AS domain,
    config ->> '$.selectors.book_link' AS link_rule,
    if(json_type(config, '$.selectors.next_page_button') = 'VARCHAR', config ->> '$.selectors.next_page_button', NULL)
        AS next_rule
FROM seeds WHERE json_type(seed) = 'VARCHAR'
