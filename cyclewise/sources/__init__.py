"""Table sources and sinks: Parquet tables, raw sensor text, the model store."""
