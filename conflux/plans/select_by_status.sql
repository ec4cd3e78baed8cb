-- The scraped work queue.
SELECT * FROM posting_state WHERE status = 'scraped'
