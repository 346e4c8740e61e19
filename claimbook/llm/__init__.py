"""Text preprocessing for LLM training: filtering, deduplication, tokenization, packing and sharding."""
