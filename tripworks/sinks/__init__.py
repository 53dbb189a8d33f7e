"""Writers: Parquet folders, CSV exports and catalog tables."""
