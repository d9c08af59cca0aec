"""Prepare text for language-model training: extraction, filtering, deduplication and packing.

Operators take and return DataFrames. They read only the columns they reference explicitly, so
other columns may have any name. The rest of the library does not depend on this package.
"""
