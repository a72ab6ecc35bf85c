"""Table-agnostic DataFrame operators shared by the jobs."""
