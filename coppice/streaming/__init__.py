"""Structured Streaming implementations of scoring, labelling, evaluation and threshold search."""
