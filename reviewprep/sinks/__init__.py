"""Writers: merged JSON Lines, cleaned Parquet datasets, keyed serving tables and JDBC."""
