"""A persistent cache of location coordinates that avoids repeated geocoding requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flagfall.functions.geo import lookup_status
from flagfall.operators.duplicates import keep_first
from flagfall.operators.geocode import IS_NEW, Geocoder, geocode_locations
from flagfall.operators.lookup import Lookup
from flagfall.sources.dataset import Dataset
from flagfall.sources.formats import Csv
from flagfall.sources.schemas import COORDINATES


def deduplicate_cache_entries(entries: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``entry_id`` for each non-null location, regardless of its coordinates."""
    non_null_entries = entries.dropna(subset=["location"])
    return keep_first(non_null_entries, ["location"], order_by="entry_id").select(
        COORDINATES.names
    )


class CoordinateCache:
    """A CSV dataset of ``location``, ``latitude`` and ``longitude``, populated by ``geocoder``.

    Until the first write, the cache is seeded from ``inherited`` (the same columns plus ``entry_id``) if
    provided, and is otherwise empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        geocoder: Geocoder,
        inherited: DataFrame | None = None,
    ):
        self.dataset = Dataset(spark, path, Csv(), schema=COORDINATES)
        self.geocoder = geocoder
        self.inherited = inherited

    def read(self) -> DataFrame:
        if self.inherited is None or self.dataset.is_complete():
            return self.dataset.read()
        return deduplicate_cache_entries(self.inherited)

    def update(self, locations: DataFrame) -> Lookup:
        """Return coordinates for the given distinct ``locations``, geocoding and saving any cache misses."""
        cached_entries = self.read()
        coordinates = geocode_locations(locations, cached_entries, self.geocoder)
        new_entries = coordinates.frame.filter(IS_NEW).select(COORDINATES.names)
        if not (self.dataset.is_complete() and new_entries.isEmpty()):
            self.dataset.write(
                cached_entries.unionByName(new_entries).hint("rebalance")
            )
        return coordinates

    def retry_failed(self) -> Lookup:
        """Retry geocoding the failed locations, cached as (0, 0), save any changes and return their coordinates."""
        cached_entries = self.read()
        has_failed = lookup_status(col("latitude"), col("longitude")) == "failed"
        retried = geocode_locations(
            cached_entries.filter(has_failed).select("location"),
            cached_entries.limit(0),
            self.geocoder,
        )
        if not (
            self.dataset.is_complete() and retried.frame.filter(~has_failed).isEmpty()
        ):
            self.dataset.write(
                cached_entries.filter(~has_failed)
                .unionByName(retried.frame.drop(IS_NEW))
                .hint("rebalance")
            )
        return retried
