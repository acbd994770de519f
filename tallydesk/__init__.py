"""Click reports, page listings, editors' worklists and quote tables for a comparison site."""

from tallydesk.settings import Settings

__all__ = ["Settings"]
