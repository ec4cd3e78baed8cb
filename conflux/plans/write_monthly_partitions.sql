-- Every ad fact with the first day of its view month.
SELECT *, CAST(date_trunc('month', view_date) AS DATE) AS month FROM ad_facts
