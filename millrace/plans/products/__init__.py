"""Products pipeline: load full and incremental CSVs into a source table and an SCD Type 1 dimension."""
