"""Text corpus preprocessing for language model training: filtering, deduplication and export.

The rest of the library does not depend on this package. See ``jobs`` for the built-in jobs.
"""
