"""Where stop data comes from and goes to: Parquet folders, CSV exports, catalog tables and JDBC."""
