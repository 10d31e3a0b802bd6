"""Readers and writers: Parquet tables, headered CSV, exported job-history lines."""
