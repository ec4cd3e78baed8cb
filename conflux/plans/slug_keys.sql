-- Hyphen and underscore slugs of every company.
SELECT company,
       trim(regexp_replace(regexp_replace(lower(company), '[^a-z0-9-]', '-', 'g'), '-+', '-', 'g'), '-') AS hyphen_slug,
       regexp_replace(lower(company), '[^\p{L}\p{Nd}]', '_', 'g') AS underscore_slug
FROM (SELECT DISTINCT company FROM posting_state WHERE company IS NOT NULL)
