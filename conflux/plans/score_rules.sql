-- Keyword score of queued postings with the seniority penalty, labels, reasons and action.
WITH q AS (
    SELECT job_id, lower(coalesce(title, '') || ' ' || description) AS t
    FROM posting_state WHERE status = 'scraped' AND length(description) > 0
),
m AS (
    SELECT job_id,
           (CASE WHEN contains(t, 'python') THEN 2 ELSE 0 END) + (CASE WHEN contains(t, 'dbt') THEN 2 ELSE 0 END)
           + (CASE WHEN contains(t, 'airflow') THEN 2 ELSE 0 END) + (CASE WHEN contains(t, 'bigquery') OR contains(t, 'sql') THEN 1 ELSE 0 END)
           + (CASE WHEN contains(t, 'docker') THEN 1 ELSE 0 END) + (CASE WHEN contains(t, 'pyspark') OR contains(t, 'spark') THEN 1 ELSE 0 END) AS tech,
           list_filter([CASE WHEN contains(t, 'python') THEN 'Python' END, CASE WHEN contains(t, 'dbt') THEN 'dbt' END,
                        CASE WHEN contains(t, 'airflow') THEN 'Airflow' END, CASE WHEN contains(t, 'bigquery') OR contains(t, 'sql') THEN 'SQL/BigQuery' END,
                        CASE WHEN contains(t, 'docker') THEN 'Docker' END, CASE WHEN contains(t, 'pyspark') OR contains(t, 'spark') THEN 'PySpark' END],
                       lambda x: x IS NOT NULL) AS key_technologies,
           list_bool_or(list_transform(['senior', 'lead', 'staff', 'architect', 'principal', 'manager', 'head', '7 years', '8 years', '10 years', '7+', '8+', '10+'],
                                       lambda w: contains(t, w))) AS penalised
    FROM q
)
SELECT job_id,
       CAST(CASE WHEN penalised THEN greatest(1, tech - 3) ELSE least(10, tech + 2) END AS INTEGER) AS match_score,
       key_technologies, penalised,
       CASE WHEN penalised THEN 'Seniority or experience terms found; the role likely needs more than a mid-level profile. Matched stack: ' || array_to_string(key_technologies, ', ') || '.'
            ELSE 'Mid-level role matching the stack: ' || array_to_string(key_technologies, ', ') || '.' END AS fit_reasons,
       CASE WHEN penalised THEN 'Skip this position: demands high-level seniority or management responsibilities.'
            ELSE 'Apply immediately highlighting your core data engineering capabilities.' END AS action_item
FROM m
