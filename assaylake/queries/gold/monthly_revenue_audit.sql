SELECT year, month, sum(total_revenue) AS monthly_revenue, sum(purchase_count)::BIGINT AS total_purchases,
       sum(unique_users)::BIGINT AS total_unique_users
FROM gold
GROUP BY ALL
