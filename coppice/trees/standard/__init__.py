"""Fit MLlib's random forest on packed row blocks, producing the same model with less time and memory."""
