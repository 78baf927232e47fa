"""DataFrame operators: grouped measures, cleaning steps and data-quality profiles."""
