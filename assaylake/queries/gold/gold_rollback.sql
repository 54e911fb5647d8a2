SELECT * EXCLUDE (snapshot_no) FROM gold_states WHERE snapshot_no = (SELECT least(2, latest) FROM snapshots)
