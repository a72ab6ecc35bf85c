"""Consolidate multiple clinic databases into one central database with Spark."""
