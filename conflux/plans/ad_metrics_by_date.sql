-- Daily campaign sums by click date; rows without a click date are left out.
SELECT campaign_id, click_date AS period, count(*) AS ads, sum(impressions)::BIGINT AS impressions,
       sum(clicks)::BIGINT AS clicks, sum(cost)::DECIMAL(20,2) AS cost
FROM ad_facts
WHERE click_date IS NOT NULL
GROUP BY campaign_id, click_date
