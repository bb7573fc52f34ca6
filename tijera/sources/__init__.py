"""Where data comes from and goes to: typed Parquet tables, SQL seed files, CSV and Parquet
report exports, and relational databases."""
