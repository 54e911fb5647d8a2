SELECT snapshot_no, s.year, s.month, count(*) AS gold_rows,
       sum(s.total_revenue) AS revenue_then, sum(g.total_revenue) AS revenue_now
FROM gold_states s JOIN gold g USING (event_date, category_code)
GROUP BY ALL
