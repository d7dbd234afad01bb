"""Flower species classification: feature preparation and random forests."""

__all__ = []
