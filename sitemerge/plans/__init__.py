"""Merge and validation plans: which operators apply to each entity, and in what order."""
