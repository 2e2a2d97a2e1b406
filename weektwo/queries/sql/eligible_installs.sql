SELECT * FROM merged_installs
