"""Output sinks: a Parquet warehouse, keyed tables and relational databases."""
