"""The warehouse layers of one run as lazily built DataFrames.

:class:`Layers` wires the operators together: landing tables to parsed rows,
typed and error tables, the event and visit tables and the enriched view.
Nothing is computed until a DataFrame is used; every property is built once
per object, so reports that share a layer share its plan. Reports that only count
rows and tags, but over every table, use :class:`CountedLayers`: it parses each
feed once and stores no more of it than the counts need.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.config import to_utc
from clicklake.operators import entities, typed
from clicklake.operators.frames import checkpointed
from clicklake.sources.landing import FEEDS, read_all_landing


class Layers:
    """Landing, typed, error, event, visit and enriched tables of one run."""

    def __init__(self, landing: dict[str, DataFrame], as_of: datetime | None = None, blank_as_null: bool = False):
        self.landing = landing
        self.as_of = to_utc(as_of)
        self.blank_as_null = blank_as_null
        self._parsed: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, as_of: datetime | None = None,
                    blank_as_null: bool = False) -> Layers:
        """Layers over the landing tables stored in ``root``."""
        return cls(read_all_landing(spark, root), as_of, blank_as_null)

    def parsed(self, feed: str) -> DataFrame:
        """Every landed row of ``feed``, typed and tagged."""
        if feed not in self._parsed:
            self._parsed[feed] = typed.parse_feed(self.landing[feed], typed.SPECS[feed], self.blank_as_null)
        return self._parsed[feed]

    def typed(self, feed: str) -> DataFrame:
        """The deduplicated typed table of ``feed``."""
        return typed.typed_rows(self.parsed(feed), typed.SPECS[feed])

    def errors(self, feed: str) -> DataFrame:
        """The error table of ``feed``."""
        return typed.quarantine(self.parsed(feed))

    @cached_property
    def event(self) -> DataFrame:
        return entities.build_events(self.typed("browser"), self.typed("location"), self.as_of)

    @cached_property
    def click(self) -> DataFrame:
        return entities.build_clicks(self.typed("device"), self.typed("geo"), self.as_of)

    @cached_property
    def enriched(self) -> DataFrame:
        return entities.enrich_events(self.event, self.click)

    @cached_property
    def orphans(self) -> DataFrame:
        return entities.orphan_events(self.event, self.click)

    def typed_tables(self) -> dict[str, DataFrame]:
        """The four typed tables by table name."""
        return {typed.SPECS[f].typed_table: self.typed(f) for f in FEEDS}

    def error_tables(self) -> dict[str, DataFrame]:
        """The four error tables by table name."""
        return {typed.SPECS[f].errors_table: self.errors(f) for f in FEEDS}


# Per feed, the typed values that decide on visits and tags of the tables built from it.
_COUNTED_VALUES = {"browser": ["click_id"], "location": [], "device": [], "geo": ["geo_country"]}


class CountedLayers(Layers):
    """The same tables for reports that only count their rows and tags.

    Each feed is parsed in one pass, which keeps the newest row per (key, month)
    and how many of the rows have errors. Only keys, versions, tags and
    the values that later tags depend on are stored, never the messages; all other
    columns are NULL. An error table has one row per key with the number of
    its rows in ``n_rows``.
    """

    def __init__(self, *args, **kwargs):
        super().__init__(*args, **kwargs)
        self._summed: dict[str, DataFrame] = {}

    def _counted(self, feed: str) -> DataFrame:
        if feed not in self._summed:
            spec = typed.SPECS[feed]
            version = ["ingest_ts", "kafka_partition", "kafka_offset"]
            newest = F.max_by(F.struct(*version, "parse_errors", *_COUNTED_VALUES[feed]), F.struct(*version, "raw"))
            errors = F.count_if(F.size("parse_errors") > 0)
            rows = self.parsed(feed).groupBy(spec.key, "part_month").agg(newest.alias("newest"), errors.alias("n_rows"))
            self._summed[feed] = checkpointed(rows.select(spec.key, "part_month", "newest.*", "n_rows"))
        return self._summed[feed]

    def typed(self, feed: str) -> DataFrame:
        spec = typed.SPECS[feed]
        rows = self._counted(feed).withColumnsRenamed(
            {"ingest_ts": "src_ingest_ts", "kafka_partition": "src_partition", "kafka_offset": "src_offset"}
        )
        kinds = super().typed(feed).schema
        columns = [F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in kinds]
        return rows.where(F.col(spec.key).isNotNull()).select(*columns)

    def errors(self, feed: str) -> DataFrame:
        return self._counted(feed).where("n_rows > 0").select("n_rows")

    @cached_property
    def event(self) -> DataFrame:
        return checkpointed(entities.build_events(self.typed("browser"), self.typed("location"), self.as_of))

    @cached_property
    def click(self) -> DataFrame:
        return checkpointed(entities.build_clicks(self.typed("device"), self.typed("geo"), self.as_of))
