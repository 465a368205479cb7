"""Table schemas, readers, the vendor feed loader and the Parquet table store."""
