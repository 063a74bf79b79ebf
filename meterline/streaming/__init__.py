"""Structured Streaming transformations and the runners that drive them over landed files."""
