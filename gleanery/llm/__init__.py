"""Operators that turn a raw corpus into training data for language models."""
