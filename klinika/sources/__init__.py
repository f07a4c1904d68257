"""Reading and writing tables: Parquet folders, JDBC databases and JSON files."""
