"""Lake storage: table definitions and overwrites that are safe for concurrent readers."""
