"""Query patterns that scale to very large and skewed tables, shared by all operators."""
