"""Training corpus preparation: filtering, deduplication, privacy, tokenization and packing."""
