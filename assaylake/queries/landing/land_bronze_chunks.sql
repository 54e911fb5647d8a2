SELECT * REPLACE (nullif(event_time, '') AS event_time, nullif(event_type, '') AS event_type,
                  nullif(category_code, '') AS category_code, nullif(brand, '') AS brand,
                  nullif(user_session, '') AS user_session)
FROM bronze_events
