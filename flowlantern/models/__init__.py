"""Attack classifiers: fitting, saving, loading, scoring and validating random forests."""
