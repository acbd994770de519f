"""Locate the current files of published reports for downstream delivery tools."""

from pyspark.sql import SparkSession

from tallydesk.plans.listings.csv_snapshot import CsvSnapshot
from tallydesk.sources.folders import find_paths
from tallydesk.sources.sliced_table import PartitionKey, PartitionedTable

# The most deeply nested tables belong to the streaming jobs, in streams/<job>/<table>.
_TABLE_DEPTHS = (1, 2, 3)


def list_published_locations(
    spark: SparkSession, output_dir: str
) -> dict[str, dict[PartitionKey, str | None]]:
    """Return the partition paths of every table under an output directory, with None for empty partitions."""
    locations = {}
    for depth in _TABLE_DEPTHS:
        for log_path in find_paths(spark, f"{output_dir}{'/*' * depth}/journal"):
            table_name = "/".join(log_path.split("/")[-depth - 1 : -1])
            locations[table_name] = PartitionedTable(
                spark, f"{output_dir}/{table_name}"
            ).locations()
    if (snapshot := CsvSnapshot.of_listings(spark, output_dir)).exists():
        locations["listings_csv"] = {(): snapshot.path}
    return dict(sorted(locations.items()))
