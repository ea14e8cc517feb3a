"""Operators for preparing language-model training text: scoring, deduplication, search,
mixing, sharding, packing and token counts over documents, pages and embeddings."""
