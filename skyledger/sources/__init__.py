"""Table sources and sinks: folders of Parquet datasets and relational databases."""
