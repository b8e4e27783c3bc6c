"""Storage layer: Parquet tables, the audit log and the warehouse that catalogs them."""
