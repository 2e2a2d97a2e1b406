"""Model training, tuning and comparison. Rows stay in Spark; only tree nodes are collected."""
