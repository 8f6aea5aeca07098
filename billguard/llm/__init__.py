"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; ``jobs`` holds
the runs over the standard tables (documents, pages, benchmark, labels). The
rest of the library does not depend on this subpackage.
"""
