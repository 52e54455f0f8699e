"""Data quality checks and audits for payloads, keys, measures and coverage."""
