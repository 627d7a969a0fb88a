"""LLM training data preparation: filtering, deduplication and sequence packing."""
