"""Reading the dispatch sources and persisting the board: parquet, JDBC, snapshots, staging."""
