"""Text-corpus operators: deduplication, classification, tokenization, packing."""
