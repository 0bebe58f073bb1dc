"""Text preparation for language model training: filtering, deduplication, mixing, tokenization and packing.

The rest of the library does not depend on this subpackage.
"""
