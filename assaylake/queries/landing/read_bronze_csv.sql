SELECT * FROM landed_events
