"""Text corpus preparation for LLM training: filtering, deduplication, search, packing, sharding.

Nothing else in the library depends on this package.
"""
