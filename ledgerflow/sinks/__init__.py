"""Writers: Parquet datasets, the ledger table and bronze object copies."""
