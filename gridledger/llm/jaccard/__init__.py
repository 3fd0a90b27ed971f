"""Exact Jaccard similarity join on word shingles that exploits relationships between sets.

``join`` is the entry point. It uses ``shingles`` and ``prefixes`` to process the text, then passes
bounded-size tiles to ``skipping`` for set comparison.
"""
