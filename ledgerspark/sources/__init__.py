"""Reading and writing ledger tables."""
