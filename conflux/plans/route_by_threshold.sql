-- Scored postings alerted (console only) at 8 or above, skipped below, stamped with the latest update time.
WITH t AS (SELECT max(updated_at) AS run_ts FROM posting_state)
SELECT job_id, match_score,
       CASE WHEN status = 'scored' AND match_score >= 8 THEN 'notified_console'
            WHEN status = 'scored' THEN 'skipped' ELSE status END AS status,
       CASE WHEN status = 'scored' THEN t.run_ts ELSE updated_at END AS updated_at
FROM posting_state, t
