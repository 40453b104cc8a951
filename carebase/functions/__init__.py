"""Column expressions shared by all jobs: text canon and JSON document access."""
