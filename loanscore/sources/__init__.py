"""Table schemas, file readers and the keyed Parquet store."""
