-- with: described_sales
SELECT category_name, sum(revenue) AS net_revenue, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       sum(revenue) / nullif(sum(sum(revenue)) OVER (), 0) AS revenue_share
FROM described_sales
GROUP BY category_name
