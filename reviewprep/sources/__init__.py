"""Readers: the Parquet tables of a data folder, JSON Lines part files and raw dump lines."""
