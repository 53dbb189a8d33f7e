"""Readers: landing files (CSV, gzip CSV, Parquet) and JDBC tables."""
