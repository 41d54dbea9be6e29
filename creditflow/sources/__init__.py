"""Where data comes from and goes: CSV files, topics (Kafka or a Parquet folder),
named tables, the landing external table and versioned folders."""
