"""Storage layer: Parquet tables, the reading store, JSON Lines files and relational databases."""
