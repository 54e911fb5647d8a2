SELECT (row_number() OVER (ORDER BY event_date, round(total_revenue, 2) DESC, category_code))::INT AS row_no, *
FROM gold
QUALIFY row_no <= 10
