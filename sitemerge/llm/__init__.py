"""Operators that turn a raw corpus into training data for language models.

Each operator has its own subpackage, and ``queries`` applies them to a directory of tables. The
rest of the library does not depend on this package.
"""
