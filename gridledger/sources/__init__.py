"""Ingestion of input tables, landed files of any layout, and the web pages that link to them."""
