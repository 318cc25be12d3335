"""Reusable DataFrame-to-DataFrame steps shared by the pipelines."""
