"""Writers: Parquet exports, the rollup table (JDBC or Parquet) and message publishing."""
