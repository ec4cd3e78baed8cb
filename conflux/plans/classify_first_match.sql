-- Pain-point statement by the first matching term.
SELECT job_id,
       CASE WHEN contains(lower(description), 'airflow') THEN 'Orchestrating complex dependencies, resolving scheduling bottlenecks, and ensuring data consistency.'
            WHEN contains(lower(description), 'dbt') THEN 'Establishing sound data modeling, modular transformations, and optimizing analytical warehouse costs.'
            ELSE 'Scaling data delivery to analytical dashboards and resolving data pipeline latency.' END AS pain_points
FROM posting_state WHERE description IS NOT NULL
