"""DataFrame transformations for counting, scoring, evaluation and analysis."""
