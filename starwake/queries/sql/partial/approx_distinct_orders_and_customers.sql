-- with: described_sales
SELECT period, country, count(*) AS line_count
FROM (SELECT unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y')]) AS period, country
      FROM described_sales WHERE order_date IS NOT NULL)
GROUP BY ALL
