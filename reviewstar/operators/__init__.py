"""Reusable operators: ranking, graph algorithms, sketches and similarity joins."""
