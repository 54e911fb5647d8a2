WITH brands AS (
    SELECT event_month, year(event_date) * 12 + month(event_date) AS month_no, coalesce(brand, 'unknown') AS brand,
           sum(price) AS revenue, count(*) AS purchase_count
    FROM purchases GROUP BY ALL
)
SELECT n.event_month, n.brand, n.revenue, n.purchase_count,
       n.revenue / nullif(sum(n.revenue) OVER (PARTITION BY n.event_month), 0) AS revenue_share,
       coalesce(b.revenue, 0) AS previous_revenue, n.revenue / nullif(b.revenue, 0) AS revenue_ratio
FROM brands n LEFT JOIN brands b ON b.brand = n.brand AND b.month_no = n.month_no - 1
