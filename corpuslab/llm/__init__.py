"""LLM training data preparation: filter, deduplicate, mix, tokenize, pack and shard.

Nothing else in the library depends on this package.
"""
