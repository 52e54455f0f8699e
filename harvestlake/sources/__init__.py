"""Data sources: input tables and the export and energy APIs."""
