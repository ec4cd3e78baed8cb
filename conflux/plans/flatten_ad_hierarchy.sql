-- Each ad with the smallest stored name of each ancestor unit at its level.
WITH names AS (SELECT level, unit_id, min(unit_name) AS unit_name FROM ad_units GROUP BY level, unit_id)
SELECT f.ad_id, f.ad_name,
       f.ad_group_id, g.unit_name AS ad_group_name,
       f.campaign_id, c.unit_name AS campaign_name,
       f.portfolio_id, p.unit_name AS portfolio_name,
       f.sub_account_id, s.unit_name AS sub_account_name,
       f.account_id, a.unit_name AS account_name,
       f.impressions, f.clicks, f.cost, f.click_date, f.view_date
FROM ad_facts f
LEFT JOIN names g ON g.level = 'ad_group' AND g.unit_id = f.ad_group_id
LEFT JOIN names c ON c.level = 'campaign' AND c.unit_id = f.campaign_id
LEFT JOIN names p ON p.level = 'portfolio' AND p.unit_id = f.portfolio_id
LEFT JOIN names s ON s.level = 'sub_account' AND s.unit_id = f.sub_account_id
LEFT JOIN names a ON a.level = 'account' AND a.unit_id = f.account_id
