"""Column functions for wikitext and plain text.

Every function transforms a string column using only built-in Spark expressions. They require no
shuffle or Python worker, support streaming, propagate nulls, and never raise on malformed input.
"""
