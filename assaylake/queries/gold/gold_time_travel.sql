SELECT * EXCLUDE (snapshot_no) FROM gold_states WHERE snapshot_no = 1
