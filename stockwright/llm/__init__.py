"""Training corpus preparation: filtering, deduplication, archives and tokenization."""
