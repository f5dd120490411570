"""Table and object I/O: Parquet, CSV and JSON tables, and landed CSV or ZIP objects."""
