"""Shared utilities for corpus operators: Arrow tasks, tokenization, chunking, keyed exchange and running totals."""
