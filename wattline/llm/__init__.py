"""Text operators for building training corpora: quality, duplicates, language, toxicity, mixing, sharding, tokens."""
