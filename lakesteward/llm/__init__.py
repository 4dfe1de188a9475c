"""Text preprocessing for LLM training: filtering, deduplication, privacy, scoring, tokenization and sharding.

Unless documented otherwise, each operator takes a DataFrame of documents and adds result columns, preserving all
rows, including duplicates and rows with null ids. Result columns overwrite input columns of the same name, other
columns pass through, and empty input produces empty output.
"""
