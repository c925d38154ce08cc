"""Runnable jobs: each takes a SparkSession and the raw-zone root and returns a DataFrame.

These are the named entry points of the library (one per report or load). They
read the raw tables under `root`, compose the operators and return the result
lazily; nothing is collected to the driver.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import analytics as N
from .operators import audit as A
from .operators import battles as B
from .operators import chaos as C
from .operators import cores as T
from .operators import discovery as D
from .operators import forecast as U
from .operators import graphs as G
from .operators import model as M
from .operators import replays as R
from .operators import reports as P
from .operators import strength, substitutes, turning
from .plans import adhoc as Q
from .plans import export as E
from .plans import ingest as I
from .plans.derived import Derived
from .plans.loads import ReportLoads
from .plans.warehouse import Warehouse
from .session import new_scratch_dir
from .streaming import arrival as S
from .sources.listings import scan_listings as _scan_listings
from .sources.raw import REPORT_TABLE, LandedFiles, RawZone
from .sources.reports import resolve_raw_files as _resolve
from .sources.reports import scan_reports as _scan
from .settings import REPORT_KINDS

K = ["month", "format_id", "elo_tier"]


def _derived(spark: SparkSession, root: str, format_id: str = None, month: str = None) -> Derived:
    return Derived(RawZone(spark, root), format_id, month)


# -- sources --------------------------------------------------------------------------

def scan_reports(spark, root, kind="usage") -> DataFrame:
    """Chosen landed file of each snapshot of one report kind, with its body."""
    raw = RawZone(spark, root)
    return _scan(raw.reports(kind), kind).select("kind", *K, "path", "body")


def resolve_raw_files(spark, root) -> DataFrame:
    """Chosen file, its landing time and copy count per (kind, snapshot), all four kinds."""
    raw = RawZone(spark, root)
    return _resolve({k: raw.reports(k) for k in REPORT_KINDS})


def scan_listings(spark, root) -> DataFrame:
    """Saved directory listings as (month, subdir, page_no, fetched_at, html)."""
    return _scan_listings(RawZone(spark, root).listing_pages())


def chaos_entries(spark, root) -> DataFrame:
    """One row per pokemon entry of every chosen chaos file, with its document position."""
    return C.entries_as_json(_derived(spark, root).entries_all)


def replay_hits(spark, root) -> DataFrame:
    """Search hits of pages read before each format's first empty or missing page."""
    return _derived(spark, root).hits


def rated_replays(spark, root) -> DataFrame:
    """Hits with an id and a rating of at least 1500."""
    return _derived(spark, root).rated


def replay_documents(spark, root) -> DataFrame:
    """Each rated replay with its latest non-empty battle log."""
    d = _derived(spark, root)
    return R.replay_documents(d.rated, d.raw.replay_logs())


# -- discovery ------------------------------------------------------------------------

def discover_months(spark, root) -> DataFrame:
    return _derived(spark, root).months


def discover_usage(spark, root) -> DataFrame:
    d = _derived(spark, root)
    return D.discover_usage(d.raw.listing_pages(), d.months)


def discover_chaos(spark, root) -> DataFrame:
    d = _derived(spark, root)
    return D.discover_chaos(d.raw.listing_pages(), d.months)


def discover_leads(spark, root) -> DataFrame:
    d = _derived(spark, root)
    return D.discover_leads(d.raw.listing_pages(), d.months)


def discover_metagame(spark, root) -> DataFrame:
    d = _derived(spark, root)
    return D.discover_metagame(d.raw.listing_pages(), d.months)


def dim_formats(spark, root) -> DataFrame:
    return _derived(spark, root).formats


def dim_months(spark, root) -> DataFrame:
    return _derived(spark, root).dim_months


def battle_totals(spark, root) -> DataFrame:
    return _derived(spark, root).totals_all


# -- parsed reports ---------------------------------------------------------------------

def usage_stats(spark, root) -> DataFrame:
    return _derived(spark, root).usage_all


def leads(spark, root) -> DataFrame:
    return _derived(spark, root).leads_all


def metagame(spark, root) -> DataFrame:
    return _derived(spark, root).metagame_all


def pokemon_details(spark, root) -> DataFrame:
    return C.pokemon_details(_derived(spark, root).entries_all)


def chaos_abilities(spark, root) -> DataFrame:
    return C.abilities(_derived(spark, root).entries_all)


def chaos_items(spark, root) -> DataFrame:
    return C.items(_derived(spark, root).entries_all)


def chaos_moves(spark, root) -> DataFrame:
    return C.moves(_derived(spark, root).entries_all)


def chaos_tera_types(spark, root) -> DataFrame:
    return C.tera_types(_derived(spark, root).entries_all)


def chaos_spreads(spark, root) -> DataFrame:
    return C.spreads(_derived(spark, root).entries_all)


def chaos_teammates(spark, root) -> DataFrame:
    return C.teammates(_derived(spark, root).entries_all)


def chaos_counters(spark, root) -> DataFrame:
    return C.checks_counters(_derived(spark, root).entries_all)


# -- replays ----------------------------------------------------------------------------

def replay_formats(spark, root, format_id=None) -> DataFrame:
    return _derived(spark, root, format_id).replay_formats


def replay_events(spark, root) -> DataFrame:
    return R.replay_events(RawZone(spark, root).replay_logs())


def replay_rosters(spark, root) -> DataFrame:
    return R.replay_rosters(R.replay_events(RawZone(spark, root).replay_logs()))


def replay_winners(spark, root) -> DataFrame:
    return R.replay_winners(R.replay_events(RawZone(spark, root).replay_logs()))


def replays(spark, root) -> DataFrame:
    return R.replays(_derived(spark, root).results_all)


def replay_teams(spark, root) -> DataFrame:
    return R.replay_teams(_derived(spark, root).results_all)


def nickname_audit(spark, root) -> DataFrame:
    return R.nickname_audit(R.replay_events(RawZone(spark, root).replay_logs()))


# -- audits of the raw zone ------------------------------------------------------------------

def _files(raw):
    return {k: raw.reports(k) for k in REPORT_KINDS}


def missing_sources(spark, root) -> DataFrame:
    """Manifest entries with no landed file, with the plain and '.gz' paths that would do."""
    d = _derived(spark, root)
    return A.missing_sources(d.manifest, _files(d.raw))


def raw_zone_audit(spark, root) -> DataFrame:
    """Listed / landed / repeated / revised / compressed-only / empty status per snapshot."""
    d = _derived(spark, root)
    chosen = None
    for k in REPORT_KINDS:
        # Only whether a body is empty matters, so its first character stands for it.
        s = _scan(d.raw.reports(k).withColumn("body", F.substring("body", 1, 1)), k).select("kind", *K, "body")
        chosen = s if chosen is None else chosen.unionByName(s)
    return A.raw_zone_audit(d.manifest, _files(d.raw), chosen)


def revised_files(spark, root) -> DataFrame:
    """Paths that landed more than once with different contents."""
    return A.revised_files(_files(RawZone(spark, root)))


def snapshot_coverage(spark, root) -> DataFrame:
    """Rows each report kind contributed per manifest snapshot."""
    d = _derived(spark, root)
    return A.snapshot_coverage(d.manifest, d.usage_all, C.pokemon_details(d.entries_all),
                               d.leads_all, d.metagame_all)


# -- loads into a warehouse ------------------------------------------------------------------

def _fresh_warehouse(spark, label) -> Warehouse:
    return Warehouse(spark, new_scratch_dir(spark, label))


def discover_sources(spark, root) -> DataFrame:
    """Writes the manifest and dimensions into a new warehouse; returns the manifest."""
    wh = _fresh_warehouse(spark, "discover")
    return I.discover_sources(wh, RawZone(spark, root)).select("source_type", *K)


def ingest_usage(spark, root, format_id=None) -> DataFrame:
    wh = _fresh_warehouse(spark, "usage")
    raw = RawZone(spark, root)
    I.discover_sources(wh, raw)
    return I.ingest_usage(wh, raw, format_id)


def ingest_chaos(spark, root, format_id=None) -> DataFrame:
    wh = _fresh_warehouse(spark, "chaos")
    raw = RawZone(spark, root)
    I.discover_sources(wh, raw)
    return I.ingest_chaos(wh, raw, format_id)


def ingest_leads(spark, root, format_id=None) -> DataFrame:
    wh = _fresh_warehouse(spark, "leads")
    raw = RawZone(spark, root)
    I.discover_sources(wh, raw)
    return I.ingest_leads(wh, raw, format_id)


def ingest_metagame(spark, root, format_id=None) -> DataFrame:
    wh = _fresh_warehouse(spark, "metagame")
    raw = RawZone(spark, root)
    I.discover_sources(wh, raw)
    return I.ingest_metagame(wh, raw, format_id)


def ingest_replays(spark, root, format_id=None, pages=None) -> DataFrame:
    wh = _fresh_warehouse(spark, "replays")
    raw = RawZone(spark, root)
    I.discover_sources(wh, raw)
    return I.ingest_replays(wh, raw, format_id, pages)


def ingest_all(spark, root, format_id=None, skip_discover=False, pages=None) -> DataFrame:
    """Raw zone -> 17 tables in a new warehouse; returns the row count of every table."""
    wh = _fresh_warehouse(spark, "warehouse")
    return I.ingest_all(wh, RawZone(spark, root), format_id, skip_discover, pages)


def table_counts(spark, root) -> DataFrame:
    return ingest_all(spark, root)


def chaos_teammates_append(spark, root) -> DataFrame:
    """Append-only teammate load into an empty table: every listed direction is a row."""
    wh = _fresh_warehouse(spark, "append")
    return I.append_teammates(wh, RawZone(spark, root))


def export_csv(spark, root, table="usage_stats", format_id="gen9ou") -> DataFrame:
    """One format's rows of a loaded table written as CSV; returns what was written."""
    wh = _fresh_warehouse(spark, "export")
    I.ingest_table(wh, RawZone(spark, root), table, format_id)
    out = new_scratch_dir(spark, "csv")
    E.export_csv(wh.read(table), format_id, out)
    return E.read_csv(spark, out, wh.read(table).schema)


def export_jsonl(spark, root, table="replays") -> DataFrame:
    """A loaded table written as newline-delimited JSON; returns what was written."""
    wh = _fresh_warehouse(spark, "export")
    I.ingest_table(wh, RawZone(spark, root), table)
    out = new_scratch_dir(spark, "jsonl")
    E.export_jsonl(wh.read(table), out)
    return E.read_jsonl(spark, out, wh.read(table).schema)


def ingest_on_arrival(spark, root) -> DataFrame:
    """usage_reports followed as a stream into usage_stats of a new warehouse."""
    wh = Warehouse(spark, new_scratch_dir(spark, "arrival"))
    return S.ingest_on_arrival(spark, f"{root.rstrip('/')}/usage_reports.parquet*", wh,
                               new_scratch_dir(spark, "arrival-checkpoint"))


def reports_on_arrival(spark, root) -> DataFrame:
    """Chaos, leads and metagame reports followed as streams into ten tables; rows per table and snapshot."""
    kinds = ("chaos", "leads", "metagame")
    loads = S.reports_on_arrival(spark, {k: f"{root.rstrip('/')}/{REPORT_TABLE[k]}.parquet*" for k in kinds},
                                 ReportLoads(spark, new_scratch_dir(spark, "reports")), new_scratch_dir(spark, "reports-checkpoint"))
    return loads.summary(kinds)


def load_landed_files(spark, folder) -> DataFrame:
    """A folder of downloaded report files loaded into the eleven report tables; rows per table and snapshot."""
    loads, files = ReportLoads(spark, new_scratch_dir(spark, "landed")), LandedFiles(spark, folder)
    for kind in REPORT_KINDS:
        loads.append(kind, files.reports(kind))
    return loads.summary()


def append_and_compact(spark, root) -> DataFrame:
    """Every landed report appended as a load, then compacted; loads and rows per table and snapshot."""
    loads, raw = ReportLoads(spark, new_scratch_dir(spark, "loads")), RawZone(spark, root)
    for kind in REPORT_KINDS:
        loads.append(kind, raw.reports(kind))
    stored = new_scratch_dir(spark, "appended")
    loads.appended_rows().write.parquet(stored)
    loads.compact()
    return (spark.read.parquet(stored).join(loads.summary(), ["table_name", *K], "left")
            .select("table_name", *K, "loads", "appended_rows", F.coalesce("row_count", F.lit(0)).alias("row_count"),
                    F.coalesce("total", F.lit(0.0)).alias("total")))


def replays_on_arrival(spark, root) -> DataFrame:
    """replay_logs followed as a stream into replay_teams of a new warehouse."""
    wh = Warehouse(spark, new_scratch_dir(spark, "replay-arrival"))
    raw = RawZone(spark, root)
    return S.replays_on_arrival(spark, f"{root.rstrip('/')}/replay_logs.parquet*",
                                raw.replay_search(), wh,
                                new_scratch_dir(spark, "replay-arrival-checkpoint"))


def rebuild_table(spark, root, table="moves") -> DataFrame:
    """One table of a warehouse emptied and loaded again; returns it."""
    wh = _fresh_warehouse(spark, "rebuild")
    raw = RawZone(spark, root)
    I.ingest_table(wh, raw, table)
    return I.rebuild_table(wh, raw, table)


def adhoc_sql(spark, root, query=None, args=None, distinct=False) -> DataFrame:
    """Analyst SQL over the warehouse tables (as the loads leave them) registered as views."""
    d = _derived(spark, root)
    Q.register_views(spark, Q.derived_tables(d))
    return Q.sql(spark, query or Q.EXAMPLE_QUERY, args, distinct)


# -- reports ----------------------------------------------------------------------------------

def top_usage(spark, root, month="2026-06", format_id="gen9ou", elo_tier=0, n=10) -> DataFrame:
    return N.top_usage(_derived(spark, root, month=month).usage_stats, (month, format_id, elo_tier), n)


def top_teammates(spark, root, month="2026-06", format_id="gen9ou", elo_tier=0, pokemon=None,
                  n=10) -> DataFrame:
    d = _derived(spark, root, month=month)
    return N.top_teammates(d.chaos_table("teammates"), d.usage_stats, (month, format_id, elo_tier),
                           pokemon, n)


def metagame_breakdown(spark, root, month="2026-06", format_id="gen9ou", elo_tier=0) -> DataFrame:
    return N.metagame_breakdown(_derived(spark, root, month=month).metagame, (month, format_id, elo_tier))


def top_items(spark, root, month="2026-06", format_id="gen9ou", elo_tier=0, pokemon=None,
              n=10) -> DataFrame:
    d = _derived(spark, root, month=month)
    return N.top_items(d.chaos_table("items"), d.usage_stats, (month, format_id, elo_tier), pokemon, n)


def top_usage_by_snapshot(spark, root) -> DataFrame:
    return N.top_usage_by_snapshot(_derived(spark, root).usage_stats)


def pokemon_profile(spark, root) -> DataFrame:
    """Usage rank and favourite choices per pokemon and snapshot, from one pass over chaos entries."""
    d = _derived(spark, root)
    return N.pokemon_profile_from_entries(C.entry_favourites(d.entries), d.usage_stats)


def spread_natures(spark, root) -> DataFrame:
    """Nature shares of each pokemon's stat spreads per snapshot."""
    return N.spread_natures(_derived(spark, root).chaos_table("spreads"))


def usage_trend(spark, root) -> DataFrame:
    return N.usage_trend(_derived(spark, root).usage_stats)


def metagame_evolution(spark, root) -> DataFrame:
    return N.metagame_evolution(_derived(spark, root).metagame)


def teammate_network(spark, root) -> DataFrame:
    return N.teammate_network(_derived(spark, root).chaos_table("teammates"))


def choice_distribution(spark, root, section="moves") -> DataFrame:
    key = {"abilities": "ability", "items": "item", "moves": "move"}[section]
    return N.choice_distribution(_derived(spark, root).chaos_table(section), key)


def counter_heatmap(spark, root, month="2026-06", format_id="gen9ou", elo_tier=0,
                    measure="ko_pct", counters=None) -> DataFrame:
    return N.counter_heatmap(_derived(spark, root, month=month).chaos_table("checks_counters"),
                             (month, format_id, elo_tier), measure, counters)


def elo_comparison(spark, root, low=0, high=1825) -> DataFrame:
    return N.elo_comparison(_derived(spark, root).usage_stats, low, high)


def lead_vs_usage(spark, root) -> DataFrame:
    d = _derived(spark, root)
    return N.lead_vs_usage(d.usage_stats, d.leads)


def teammate_clusters(spark, root, month="2026-06", format_id="gen9ou", elo_tier=0,
                      min_weight=2000.0) -> DataFrame:
    return G.teammate_clusters(_derived(spark, root, month=month).chaos_table("teammates"),
                               (month, format_id, elo_tier), min_weight)


def counter_rank(spark, root, month="2026-06", format_id="gen9ou", elo_tier=0, d=0.85) -> DataFrame:
    return G.counter_rank(_derived(spark, root, month=month).chaos_table("checks_counters"),
                          (month, format_id, elo_tier), d)


def replay_win_rates(spark, root) -> DataFrame:
    return B.replay_win_rates(_derived(spark, root).sides)


def matchup_win_rates(spark, root) -> DataFrame:
    return B.matchup_win_rates(_derived(spark, root).lineups)


def counter_replay_agreement(spark, root) -> DataFrame:
    """Chaos counters of every loaded snapshot with the replay head-to-head record of the pair."""
    d = _derived(spark, root)
    return B.counter_replay_agreement(d.chaos_table("checks_counters"), d.lineups)


def replay_teammate_pairs(spark, root) -> DataFrame:
    return B.replay_teammate_pairs(_derived(spark, root).lineups)


def replay_vs_ladder_usage(spark, root) -> DataFrame:
    d = _derived(spark, root)
    return B.replay_vs_ladder_usage(d.lineups, d.usage_stats)


def player_activity(spark, root) -> DataFrame:
    return B.player_activity(_derived(spark, root).results)


def format_activity(spark, root) -> DataFrame:
    return B.format_activity(_derived(spark, root).results)


def replay_rating_quantiles(spark, root) -> DataFrame:
    return B.replay_rating_quantiles(_derived(spark, root).replays)


def distinct_players_approx(spark, root) -> DataFrame:
    return B.distinct_players_approx(_derived(spark, root).replays)


def frequent_pokemon_approx(spark, root) -> DataFrame:
    return B.frequent_pokemon_approx(_derived(spark, root).sides)


def replay_win_model(spark, root) -> DataFrame:
    return M.replay_win_model(_derived(spark, root).results)


def team_cores(spark, root, min_teams=3, one_in=1000) -> DataFrame:
    """Groups of three or more pokemon that recur together on rated teams, per format."""
    return T.team_cores(T.teams_of(_derived(spark, root).results), min_teams, one_in)


def replay_move_usage(spark, root) -> DataFrame:
    """Moves that each species really uses in collected rated battles, per format."""
    d = _derived(spark, root)
    return R.replay_move_usage(d.results, d.raw.replay_logs())


def replay_counters(spark, root) -> DataFrame:
    """Checks and counters worked out from collected rated battles, per month and format."""
    d = _derived(spark, root)
    return R.replay_counters(d.results, d.raw.replay_logs())


def player_strength(spark, root) -> DataFrame:
    """How strong each player is per format, by who beat whom."""
    return strength.player_strength(_derived(spark, root).results)


def usage_turning_points(spark, root) -> DataFrame:
    """The day on which each pokemon's usage in rated battles changed most clearly, per format."""
    return turning.usage_turning_points(_derived(spark, root).results)


def pokemon_substitutes(spark, root, k=5) -> DataFrame:
    """The pokemon whose move choices are most like those of each pokemon, in every snapshot."""
    return substitutes.pokemon_substitutes(_derived(spark, root).chaos_table("moves"), k)


def build_changes(spark, root) -> DataFrame:
    """Shifts of each pokemon's abilities, items and moves since its previous month."""
    return N.build_changes(C.choices(_derived(spark, root).entries))


def usage_forecast(spark, root, known_before=None) -> DataFrame:
    """The coming month's usage of each pokemon per format and tier."""
    return U.usage_forecast(_derived(spark, root).usage_stats, known_before)


def rejected_report_lines(spark, root) -> DataFrame:
    """Report lines that the loads drop or fill with zeros, written to a table of their own and returned."""
    raw, target = RawZone(spark, root), new_scratch_dir(spark, "rejected")
    for kind in ("usage", "leads", "metagame"):
        judged = P.judged_lines(_scan(raw.reports(kind), kind), kind).filter("reason IS NOT NULL")
        judged.select(F.lit(kind).alias("kind"), "*").write.mode("append").parquet(target)
    return spark.read.parquet(target)
