"""Paid-link click reporting: provider reports, the site summary and analyses of both."""
