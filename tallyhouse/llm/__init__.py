"""Operators that turn a raw text corpus into training data for language models.

`queries` applies each of them to stored tables. The rest of the library does not depend on this package.
"""
