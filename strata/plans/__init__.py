"""The pipeline's jobs, each a DataFrame plan over layer tables."""
