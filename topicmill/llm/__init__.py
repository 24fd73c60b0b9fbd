"""Operators that turn a web crawl into training data for language models. See README.md in this directory.

Nothing else in the library imports this package.
"""
