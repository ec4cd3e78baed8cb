-- Vocabulary terms found in each description, in vocabulary order.
SELECT job_id,
       list_filter(['dbt', 'airflow', 'bigquery', 'pyspark', 'pandas', 'docker', 'sql', 'data modeling', 'analytics engineering'],
                   lambda k: contains(lower(description), k)) AS keywords
FROM posting_state WHERE description IS NOT NULL
