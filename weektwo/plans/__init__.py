"""Jobs that apply operators to tables and write the results. They are safe to interrupt and rerun."""
