"""Declarative views of the warehouse computed straight from the raw zone.

`Derived` builds, lazily and once per instance, the DataFrames that the load jobs
would leave in the warehouse (manifest-restricted facts, replays) without writing
anything. Read-only reports compose these; the load jobs in `ingest` write them.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import chaos as C
from ..operators import discovery as D
from ..operators import replays as R
from ..operators import reports as P
from ..sources.raw import RawZone
from ..sources.reports import scan_reports

K = ["month", "format_id", "elo_tier"]


class Derived:
    def __init__(self, raw: RawZone, format_id: str = None, month: str = None):
        """format_id restricts loads to one format; month restricts report files to one month
        (a path-prefix filter the Parquet reader applies with row-group statistics)."""
        self.raw = raw
        self.spark = raw.spark
        self.format_id = format_id
        self.month = month

    # -- raw resolution -------------------------------------------------------------
    def scan(self, kind: str) -> DataFrame:
        files = self.raw.reports(kind)
        if self.month:
            files = files.filter(F.col("path").startswith(f"{kind}/{self.month}/"))
        return scan_reports(files, kind)

    # -- discovery ------------------------------------------------------------------
    @cached_property
    def months(self) -> DataFrame:
        return D.discover_months(self.raw.listing_pages())

    @cached_property
    def manifest(self) -> DataFrame:
        return D.source_manifest(self.raw.listing_pages(), self.months)

    def manifest_of(self, kind: str, format_id: str = None) -> DataFrame:
        m = self.manifest.filter(F.col("source_type") == kind)
        if format_id:
            m = m.filter(F.col("format_id") == format_id)
        return m.select(*K)

    def _loaded(self, df: DataFrame, kind: str) -> DataFrame:
        return df.join(self.manifest_of(kind, self.format_id), K, "left_semi")

    # -- parsed reports (every landed snapshot) -------------------------------------
    @cached_property
    def usage_all(self) -> DataFrame:
        return P.usage_stats(self.scan("usage"))

    @cached_property
    def leads_all(self) -> DataFrame:
        return P.leads(self.scan("leads"))

    @cached_property
    def metagame_all(self) -> DataFrame:
        return P.metagame(self.scan("metagame"))

    @cached_property
    def totals_all(self) -> DataFrame:
        return P.battle_totals(self.scan("usage"))

    @cached_property
    def entries_all(self) -> DataFrame:
        return C.chaos_entries(self.scan("chaos"))

    # -- the warehouse as the load jobs leave it ------------------------------------
    @cached_property
    def usage_stats(self) -> DataFrame:
        return self._loaded(self.usage_all, "usage")

    @cached_property
    def leads(self) -> DataFrame:
        return self._loaded(self.leads_all, "leads")

    @cached_property
    def metagame(self) -> DataFrame:
        return self._loaded(self.metagame_all, "metagame")

    @cached_property
    def entries(self) -> DataFrame:
        return self._loaded(self.entries_all, "chaos")

    def chaos_table(self, name: str) -> DataFrame:
        return C.SECTION_TABLES[name](self.entries)

    @cached_property
    def loaded_totals(self) -> DataFrame:
        loaded = self.usage_stats.select(*K).distinct()
        return self.totals_all.join(loaded, K, "left_semi")

    @cached_property
    def dim_months(self) -> DataFrame:
        return D.dim_months(self.months, self.loaded_totals)

    @cached_property
    def formats(self) -> DataFrame:
        return D.dim_formats(self.manifest)

    # -- replays ----------------------------------------------------------------------
    @cached_property
    def replay_formats(self) -> DataFrame:
        return self.manifest_of("usage", self.format_id).select("format_id").distinct()

    @cached_property
    def hits(self) -> DataFrame:
        return R.replay_hits(self.raw.replay_search())

    @cached_property
    def rated(self) -> DataFrame:
        return R.rated_replays(self.hits)

    @cached_property
    def parsed_logs(self) -> DataFrame:
        return R.parsed_logs(self.raw.replay_logs())

    @cached_property
    def results_all(self) -> DataFrame:
        return R.replay_results(self.rated, self.parsed_logs)

    @cached_property
    def results(self) -> DataFrame:
        """Replays as the replay load leaves them: hits of manifest usage formats only."""
        rated = self.rated.join(self.replay_formats, "format_id", "left_semi")
        return R.replay_results(rated, self.parsed_logs)

    @cached_property
    def replays(self) -> DataFrame:
        return R.replays(self.results)

    @cached_property
    def replay_teams(self) -> DataFrame:
        return R.replay_teams(self.results)

    @cached_property
    def lineups(self) -> DataFrame:
        """Each replay's team as one array, from one pass over the logs."""
        return R.lineups_from_results(self.results)

    @cached_property
    def sides(self) -> DataFrame:
        """Team rows with format, month and decided flag, from one pass over the logs."""
        return R.side_rows_from_results(self.results)
