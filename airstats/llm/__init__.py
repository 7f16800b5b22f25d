"""Text corpus preprocessing for language-model training: filtering, deduplication, mixing, packing and output.

Nothing else in the library depends on this package.
"""
