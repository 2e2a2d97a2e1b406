"""Readers and writers for input tables, the report table, the model store, text files and JDBC."""
