"""Per-run configuration."""

from dataclasses import dataclass, replace
from datetime import date, datetime, time

from tallydesk.sources.database import Database


@dataclass(frozen=True)
class Settings:
    """The timing, site, data sources and output location of a run.

    The library never reads the system clock, so runs are reproducible. The defaults describe
    an example site on the morning of 24 April 2024.

    Attributes:
        as_of: The reporting date, and the exclusive end of month-to-date periods.
        run_time: The start of the run, in the site's local time.
        scheduled_time: The scheduled time of the daily morning run, which also determines when a month closes.
        initial_cursor: The change report's starting cursor, used while its log is empty.
        base_url: The scheme and host that page paths are appended to.
        time_zone: The site's time zone.
        click_sheets: Whether the morning run also writes the providers' reports as wide CSV sheets.
        output_dir: The report output directory. If unset, each query writes to a new
            directory under ``spark.checkpoint.dir``.
        activity_dir: The output directory of the activity load. If set, period reports read
            only the date partitions they need from it, instead of scanning the input table.
        cms_suffix: A suffix appended to the CMS table names to read an archived snapshot.
        cms_dir: The output directory of the bucketed CMS tables. If set, listings are built from them.
        responses_dir: The output directory of the insurer response archive. If set, lookups use it.
        activity_database: The database to read activity from instead of files. Click aggregation is pushed down.
        cms_database: The database from which listings read the CMS and per-type product tables instead of files.
        changes_database: The database from which the change report reads new changes instead of files.
        products_database: The database from which the change report reads the affected products.
        links_database: The database from which the monetised change report reads paid links and their versions.
    """

    as_of: date = date(2024, 4, 24)
    run_time: datetime = datetime(2024, 4, 24, 9, 0)
    scheduled_time: time = time(9)
    initial_cursor: datetime = datetime(2024, 4, 1)
    base_url: str = "https://example.com"
    time_zone: str = "Australia/Sydney"
    click_sheets: bool = False
    output_dir: str | None = None
    activity_dir: str | None = None
    cms_suffix: str = ""
    cms_dir: str | None = None
    responses_dir: str | None = None
    activity_database: Database | None = None
    cms_database: Database | None = None
    changes_database: Database | None = None
    products_database: Database | None = None
    links_database: Database | None = None

    @property
    def host(self) -> str:
        """The base URL without its scheme, as shown in product links."""
        return self.base_url.split("://", 1)[-1]

    def at(self, run_time: datetime) -> "Settings":
        """Return a copy with the given ``run_time`` and its date as ``as_of``."""
        return replace(self, run_time=run_time, as_of=run_time.date())


DEFAULTS = Settings()
