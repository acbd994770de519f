"""Readers for the site's tables and storage for the reports."""
