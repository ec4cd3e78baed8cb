-- Violation counts of the ad fact and unit rules.
WITH groups AS (SELECT * FROM ad_units WHERE level = 'ad_group'),
existing AS (SELECT f.* FROM ad_facts f WHERE f.ad_group_id IN (SELECT unit_id FROM groups))
SELECT 'duplicate_ad' AS rule, coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS violations FROM (SELECT count(*) AS n FROM ad_facts GROUP BY ad_id)
UNION ALL SELECT 'duplicate_unit', coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT FROM (SELECT count(*) AS n FROM ad_units GROUP BY unit_id)
UNION ALL SELECT 'orphan_ad_group', count(*) FROM ad_facts WHERE ad_group_id NOT IN (SELECT unit_id FROM groups)
UNION ALL SELECT 'ancestor_mismatch', count(*) FROM existing e WHERE NOT EXISTS (
    SELECT 1 FROM groups g WHERE g.unit_id = e.ad_group_id
      AND g.campaign_id IS NOT DISTINCT FROM e.campaign_id AND g.portfolio_id IS NOT DISTINCT FROM e.portfolio_id
      AND g.sub_account_id IS NOT DISTINCT FROM e.sub_account_id AND g.account_id IS NOT DISTINCT FROM e.account_id)
UNION ALL SELECT 'negative_clicks', count(*) FILTER (WHERE clicks < 0) FROM ad_facts
UNION ALL SELECT 'negative_impressions', count(*) FILTER (WHERE impressions < 0) FROM ad_facts
UNION ALL SELECT 'negative_cost', count(*) FILTER (WHERE cost < 0) FROM ad_facts
UNION ALL SELECT 'clicks_over_impressions', count(*) FILTER (WHERE clicks > impressions) FROM ad_facts
UNION ALL SELECT 'null_dates', count(*) FILTER (WHERE click_date IS NULL OR view_date IS NULL) FROM ad_facts
