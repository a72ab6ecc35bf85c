"""Machine learning models that require pooled training data from all sites."""
