"""Writers for tables: parquet folders (batch, per-micro-batch idempotent) and JDBC."""
