-- Search pages before the first failed or card-less page of their (crawl, term), below page 3.
WITH pages AS (
    SELECT page_id, crawl_id, term, page_no, fetched_at,
           (http_status IS DISTINCT FROM 200 OR html IS NULL OR NOT regexp_matches(html, '(?i)<li[\s>/]')) AS bad
    FROM crawl_pages WHERE kind = 'search'
),
per_page AS (
    SELECT crawl_id, term, page_no, bool_or(bad) AS any_bad, arg_max(page_id, (fetched_at, page_id)) AS page_id
    FROM pages GROUP BY crawl_id, term, page_no
),
first_bad AS (SELECT crawl_id, term, min(page_no) AS first_bad FROM per_page WHERE any_bad GROUP BY crawl_id, term)
SELECT p.page_id, p.crawl_id, p.term, p.page_no
FROM per_page p LEFT JOIN first_bad b ON b.crawl_id = p.crawl_id AND b.term IS NOT DISTINCT FROM p.term
WHERE NOT p.any_bad AND p.page_no < 3 AND (b.first_bad IS NULL OR p.page_no < b.first_bad)
