"""Writers: versioned Parquet tables and JSON document export."""
