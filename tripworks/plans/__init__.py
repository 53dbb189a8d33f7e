"""End-to-end jobs.  Each public ``*_job`` function takes (spark, data_dir)."""
