SELECT * EXCLUDE (n_records, conflicting) FROM merged_installs
