"""Reading and writing the archive's tables, landing dumps, ledgers and exports."""
