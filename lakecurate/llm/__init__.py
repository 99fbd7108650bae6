"""Operators that prepare web text and vectors for training language models."""
