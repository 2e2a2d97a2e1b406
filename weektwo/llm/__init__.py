"""Operators that turn a web crawl into training data for language models.

The rest of the library does not depend on this package. See `README.md` in this directory.
"""
