"""Reports on the consolidated database."""
