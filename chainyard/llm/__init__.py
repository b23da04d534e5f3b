"""Operators that clean, search, score and pack text for training language models."""
