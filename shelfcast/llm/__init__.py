"""Text corpus preparation for language model training: filtering, deduplication and mixing.

Nothing else in the library depends on this package. `queries` applies each operator to a folder
of tables. See this package's `README.md` for an overview of how the operators fit together.
"""
