"""Reading and writing export files (CSV, xlsx, Parquet) and relational databases."""
