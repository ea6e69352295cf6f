"""Generic DataFrame operations that are independent of any job's schema."""
