"""Recovery: change logging, time travel and restoring deleted rows for an employee table."""
