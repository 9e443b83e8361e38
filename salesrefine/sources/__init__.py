"""Discover and read landed files and raw table exports."""
