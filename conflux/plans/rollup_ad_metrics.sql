-- Hierarchical rollup of ad metrics with the deepest grouped level named.
SELECT CASE grouping_id(account_id, sub_account_id, portfolio_id, campaign_id, ad_group_id)
            WHEN 0 THEN 'ad_group' WHEN 1 THEN 'campaign' WHEN 3 THEN 'portfolio'
            WHEN 7 THEN 'sub_account' WHEN 15 THEN 'account' ELSE 'total' END AS level,
       account_id, sub_account_id, portfolio_id, campaign_id, ad_group_id,
       count(*) AS ads, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       sum(cost)::DECIMAL(20,2) AS cost
FROM ad_facts
GROUP BY ROLLUP (account_id, sub_account_id, portfolio_id, campaign_id, ad_group_id)
