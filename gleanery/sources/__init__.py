"""Readers and writers for any file system shared across the cluster."""
