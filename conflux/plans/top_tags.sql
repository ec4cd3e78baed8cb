-- First three matched terms capitalised ('dbt' kept), or the default list.
WITH tags AS (
    SELECT job_id,
           list_filter(['dbt', 'airflow', 'bigquery', 'pyspark', 'pandas', 'docker', 'sql', 'data modeling', 'analytics engineering'],
                       lambda k: contains(lower(description), k)) AS keywords
    FROM posting_state WHERE description IS NOT NULL
)
SELECT job_id,
       CASE WHEN len(keywords) = 0 THEN ['Python', 'SQL', 'dbt']
            ELSE list_transform(keywords[1:3], lambda k: CASE WHEN k = 'dbt' THEN k ELSE upper(k[1]) || lower(k[2:]) END) END AS top_tech
FROM tags
