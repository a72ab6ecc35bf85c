"""Read-only database audits, run before or between merges."""
