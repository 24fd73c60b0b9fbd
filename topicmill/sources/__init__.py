"""Data sources and sinks: dumps, wikitext files, tables, word lists and job outputs."""
