"""Replays: search pages to hits, battle logs to rosters and winners.

Each battle log is folded inside its own row with higher-order functions
(`transform`, `filter`, `aggregate`), so the log text is never shuffled: only the
small roster and winner travel to the key-based steps that follow.
"""

import re
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import WS, json_value, lines, strip
from ..settings import MIN_REPLAY_RATING
from .chaos import is_object, whole_number

# Trailing parenthesised note of a switch label, such as ' (shiny)'.
LABEL_NOTE = WS + r"*\(.*?\)$"


def latest_search_pages(search: DataFrame) -> DataFrame:
    """The latest fetch of each (format_id, page); ties go to the greater body."""
    w = Window.partitionBy("format_id", "page").orderBy(F.col("fetched_at").desc(),
                                                        F.col("body").desc())
    return search.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def _readable(body: Column) -> Column:
    """A search page that continues the crawl: a valid, non-empty JSON array."""
    hits = json_value(body, "array<variant>")
    return hits.isNotNull() & (F.size(hits) > 0)


def _string_list(v: Column) -> Column:
    """A JSON array whose elements are all strings (an empty array included)."""
    items = F.try_variant_get(v, "$", "array<variant>")
    return items.isNotNull() & F.forall(items, lambda x: F.schema_of_variant(x) == "STRING")


def page_cutoffs(search: DataFrame) -> DataFrame:
    """Per format, the first page number (from 1) that is missing or not readable.

    Works on (format_id, page, readable) only: readability of each page's latest
    fetch comes from a grouped max_by (copies fetched at the same time are
    identical), the first gap from an anti-join of page+1 against the pages
    present, so no body is shuffled and no format is ordered in one task.
    """
    meta = (search.filter(F.col("page") >= 1)
            .groupBy("format_id", "page")
            .agg(F.max_by(_readable(F.col("body")), "fetched_at").alias("ok")))
    stops = meta.filter(~F.col("ok")).groupBy("format_id").agg(F.min("page").alias("stop"))
    present = meta.select("format_id", "page")
    candidates = (present.select("format_id", (F.col("page") + 1).alias("page"))
                  .unionByName(present.select("format_id", F.lit(1).cast("bigint").alias("page")))
                  .distinct())
    gaps = (candidates.join(present, ["format_id", "page"], "left_anti")
            .groupBy("format_id").agg(F.min("page").alias("gap")))
    return (gaps.join(stops, "format_id", "left")
            .select("format_id", F.least("gap", F.coalesce("stop", "gap")).alias("cut")))


def replay_hits(search: DataFrame) -> DataFrame:
    """One row per search hit on pages read before each format's first stop page.

    A format stops at the first page number (from 1) that is missing, invalid
    JSON, not an array or an empty array; that page and all later ones are
    ignored.
    """
    cut = page_cutoffs(search)
    kept = search.filter(F.col("page") >= 1).join(cut, "format_id") \
        .filter(F.col("page") < F.col("cut")).drop("cut")
    pages = latest_search_pages(kept).select("format_id", "page",
                                             json_value("body", "array<variant>").alias("hits"))
    h = F.col("hit")
    rid = F.try_variant_get(h, "$.id", "variant")
    players = F.try_variant_get(h, "$.players", "variant")
    upload = F.try_variant_get(h, "$.uploadtime", "variant")
    return (pages.select("format_id", "page", F.posexplode("hits").alias("pos", "hit"))
            .filter(is_object(h))
            .select("format_id", "page", F.col("pos").cast("int").alias("pos"),
                    F.when(F.schema_of_variant(rid) == "STRING",
                           F.try_variant_get(rid, "$", "string")).alias("replay_id"),
                    whole_number(F.try_variant_get(h, "$.rating", "variant")).alias("rating"),
                    F.when(_string_list(players),
                           F.try_variant_get(players, "$", "array<string>")).alias("players"),
                    F.when(upload.isNull(), F.lit(0).cast("bigint"))
                    .otherwise(whole_number(upload)).alias("uploadtime")))


def rated_replays(hits: DataFrame, min_rating: int = MIN_REPLAY_RATING) -> DataFrame:
    """Hits worth fetching: a non-empty id and a rating of at least min_rating (NULL as 0)."""
    return hits.filter(F.col("replay_id").isNotNull() & (F.col("replay_id") != "")
                       & (F.coalesce("rating", F.lit(0)) >= min_rating))


def latest_logs(logs: DataFrame) -> DataFrame:
    """The latest fetch of each replay's log (ties: greater log)."""
    w = Window.partitionBy("replay_id").orderBy(F.col("fetched_at").desc(), F.col("log").desc())
    return logs.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def replay_documents(rated: DataFrame, logs: DataFrame) -> DataFrame:
    """Each distinct rated (format_id, replay_id) with its latest, non-empty log."""
    ids = rated.select("format_id", "replay_id").distinct()
    wanted = logs.join(ids.select("replay_id").distinct(), "replay_id", "left_semi")
    chosen = latest_logs(wanted).select("replay_id", "log")
    return ids.join(chosen, "replay_id").filter(F.col("log") != "") \
        .select("format_id", "replay_id", "log")


def _parts(line: Column) -> Column:
    return F.split(line, "\\|", -1)


def replay_events(logs: DataFrame) -> DataFrame:
    """Ordered player, switch and win events of each replay's latest log.

    Each log is cut to its events in its own row; only those are shuffled to pick the latest fetch
    (copies with equal fetch times are identical).
    """
    numbered = F.transform(lines("log"), lambda x, i: F.struct(i.cast("bigint").alias("line_no"), _parts(x).alias("p")))
    tag = lambda x: F.get(x["p"], 1)
    kept = F.filter(numbered, lambda x: ((tag(x) == "player") & (F.size(x["p"]) >= 4))
                    | (tag(x).isin("switch", "win") & (F.size(x["p"]) >= 3)))
    events = F.transform(kept, lambda x: F.struct(
        x["line_no"].alias("line_no"), tag(x).alias("tag"), F.get(x["p"], 2).alias("arg1"),
        F.when(tag(x) != "win", F.get(x["p"], 3)).alias("arg2")))
    return (logs.select("replay_id", "fetched_at", events.alias("events")).groupBy("replay_id")
            .agg(F.max_by("events", "fetched_at").alias("events")).select("replay_id", F.inline("events")))


def switch_label(arg1: Column) -> Column:
    """Roster name of a switch target: after ': ', before the first comma, note removed."""
    after = F.get(F.split(arg1, ": ", 2), 1)
    name = strip(F.substring_index(after, ",", 1))
    return strip(F.regexp_replace(name, LABEL_NOTE, ""))


def switch_side(arg1: Column) -> Column:
    return F.when(arg1.startswith("p1"), F.lit("p1")).when(arg1.startswith("p2"), F.lit("p2"))


def replay_rosters(events: DataFrame) -> DataFrame:
    """(replay_id, side, pokemon, first_line) from switch events, first-seen line kept."""
    sw = events.filter((F.col("tag") == "switch") & F.col("arg1").contains(": "))
    named = sw.select("replay_id", "line_no", switch_side(F.col("arg1")).alias("side"),
                      switch_label(F.col("arg1")).alias("pokemon"))
    return (named.filter(F.col("side").isNotNull() & (F.col("pokemon") != ""))
            .groupBy("replay_id", "side", "pokemon").agg(F.min("line_no").alias("first_line")))


def _winner_fold(ev: Column) -> Column:
    """Fold (tag, a1, a2) events in line order into the final winner ('p1', 'p2' or NULL)."""
    init = F.struct(F.lit("").alias("p1"), F.lit("").alias("p2"),
                    F.lit(None).cast("string").alias("winner"))

    def step(s, e):
        won = strip(e["a1"])
        return (F.when((e["tag"] == "player") & (e["a1"] == "p1"),
                       F.struct(e["a2"].alias("p1"), s["p2"].alias("p2"), s["winner"].alias("winner")))
                .when((e["tag"] == "player") & (e["a1"] == "p2"),
                      F.struct(s["p1"].alias("p1"), e["a2"].alias("p2"), s["winner"].alias("winner")))
                .when(e["tag"] == "win",
                      F.struct(s["p1"].alias("p1"), s["p2"].alias("p2"),
                               F.when(won == s["p1"], F.lit("p1"))
                               .when(won == s["p2"], F.lit("p2"))
                               .otherwise(s["winner"]).alias("winner")))
                .otherwise(s))

    return F.aggregate(ev, init, step, lambda s: s["winner"])


def replay_winners(events: DataFrame) -> DataFrame:
    """Winner of each replay covered by the events, NULL when never decided."""
    ev = F.struct("line_no", "tag", F.col("arg1").alias("a1"), F.col("arg2").alias("a2"))
    grouped = events.groupBy("replay_id").agg(F.array_sort(F.collect_list(ev)).alias("ev"))
    return grouped.select("replay_id", _winner_fold(F.col("ev")).alias("winner"))


# A whole log line (lines end at LF, CR LF or CR) whose second '|'-separated field is
# switch, player or win; no other line feeds the roster or the winner.
EVENT_LINE = r"(?:^|(?<=[\r\n]))[^|\r\n]*\|(?:switch|player|win)\|[^\r\n]*"


def split_events(log: Column) -> Column:
    """The switch, player and win lines of a log in order, each split at '|'.

    The regular expression cuts these lines out of the text natively, so the
    per-line lambdas only see the few lines that matter.
    """
    return F.transform(F.regexp_extract_all(log, F.lit(EVENT_LINE), 0), _parts)


def log_roster(parts: Column) -> Column:
    """Distinct (side, pokemon) switched in, in first-seen order, from split log lines."""
    sw = F.filter(parts, lambda p: (F.get(p, 1) == "switch") & (F.size(p) >= 3)
                  & F.get(p, 2).contains(": "))
    named = F.transform(sw, lambda p: F.struct(switch_side(F.get(p, 2)).alias("side"),
                                               switch_label(F.get(p, 2)).alias("pokemon")))
    return F.array_distinct(F.filter(named, lambda x: x["side"].isNotNull() & (x["pokemon"] != "")))


def log_winner(parts: Column) -> Column:
    """Winner from split log lines: 'p1', 'p2' or NULL."""
    pw = F.filter(parts, lambda p: ((F.get(p, 1) == "player") & (F.size(p) >= 4))
                  | ((F.get(p, 1) == "win") & (F.size(p) >= 3)))
    ev = F.transform(pw, lambda p: F.struct(F.get(p, 1).alias("tag"), F.get(p, 2).alias("a1"),
                                            F.get(p, 3).alias("a2")))
    return _winner_fold(ev)


# A log line that puts a species into a slot or uses a move: its tag and what follows.
MOVE_LINE = re.compile(r"(?:^|(?<=[\r\n]))[^|\r\n]*\|(switch|drag|move)\|([^\r\n]*)")


def moves_used(log: str) -> Counter:
    """How often each (side, pokemon, move) occurs in a log, the pokemon being the species then in the slot.

    Labels are nicknames at the players' choice; the species stands in the switch line alone.
    """
    uses, slots = Counter(), {}
    for tag, rest in MOVE_LINE.findall(log):
        target, *fields = rest.split("|")
        slot, named, _ = target.partition(": ")
        if not named:
            continue
        if tag != "move":
            slots[slot] = fields[0].split(",")[0].strip() if fields else None
        elif fields and fields[0].strip() and slots.get(slot):
            uses[slot[:2], slots[slot], fields[0].strip()] += 1
    return uses


# Logs that a worker holds as Python objects at once.
LOGS = 256


def counted_logs(batches, count, names: list[str]):
    """Record batches of (replay_id, fetched_at, log) with the log replaced by its counts, `LOGS` at most at a time."""
    for batch in (whole.slice(at, LOGS) for whole in batches for at in range(0, whole.num_rows, LOGS)):
        found = [count(log or "") for log in batch.column(2).to_pylist()]
        keys = [key for counts in found for key in counts]
        columns = [pa.array([key[i] for key in keys], pa.string()) for i in range(len(names))] + [pa.array([n for counts in found for n in counts.values()], pa.int64())]
        ends = pa.array(list(accumulate(map(len, found), initial=0)), pa.int32())
        counts = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, names=[*names, "n"]))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), counts], names=["replay_id", "fetched_at", "counts"])


def latest_counts(logs: DataFrame, count, names: list[str]) -> DataFrame:
    """(replay_id, counts): what `count` finds in the latest fetch of each replay's log.

    `count` turns a log into a Counter of string tuples, named by `names`. It runs where the logs lie;
    only its counts are shuffled.
    """
    fields = ",".join(f"{name}:string" for name in names)
    reduced = logs.select("replay_id", "fetched_at", "log").mapInArrow(
        lambda batches: counted_logs(batches, count, names), f"replay_id string, fetched_at timestamp, counts array<struct<{fields},n:long>>")
    return reduced.groupBy("replay_id").agg(F.max_by("counts", "fetched_at").alias("counts"))


def replay_move_usage(results: DataFrame, logs: DataFrame) -> DataFrame:
    """How often each species uses each move per format, on how many sides, and how many of those won.

    Which species stands in a slot is a running state that built-in functions could only search anew for
    every move, so Python reads each log once.
    """
    latest = latest_counts(logs, moves_used, ["side", "pokemon", "move"])
    rows = results.select("replay_id", "format_id", "winner").join(latest, "replay_id").select("format_id", "winner", F.inline("counts"))
    return (rows.groupBy("format_id", "pokemon", "move")
            .agg(F.sum("n").alias("uses"), F.count(F.lit(1)).alias("sides"), F.count_if(F.col("side") == F.col("winner")).alias("wins")))


# A log line that fills a slot, or may tell that the pokemon in it is knocked out.
SLOT_LINE = re.compile(r"(?:^|(?<=[\r\n]))[^|\r\n]*\|(switch|drag|faint|-damage)\|([^\r\n]*)")
NO_HEALTH = re.compile(r"0(?:[/\s]|\Z)")


def encounters(log: str) -> Counter:
    """How often each (pokemon, opponent, end) occurs in a log.

    Two species face each other while they stand in slots of the two sides. The end is 'ko' or 'switch' where
    the first of them left that way, and empty otherwise. Every encounter counts in both directions.
    """
    ends, slots = Counter(), {}

    def leave(slot: str, how: str) -> None:
        gone = slots.pop(slot, None)
        for other, name in slots.items():
            if gone and other[:2] != slot[:2] and name != gone:
                ends[gone, name, how] += 1
                ends[name, gone, ""] += 1

    for tag, rest in SLOT_LINE.findall(log):
        target, *fields = rest.split("|")
        slot, named, _ = target.partition(": ")
        if not named or slot[:2] not in ("p1", "p2"):
            continue
        if tag in ("switch", "drag"):
            leave(slot, "switch" if tag == "switch" else "")
            if fields and (species := fields[0].split(",")[0].strip()):
                slots[slot] = species
        elif tag == "faint" or fields and NO_HEALTH.match(fields[0]):
            leave(slot, "ko")
    for slot in list(slots):
        leave(slot, "")
    return ends


def replay_counters(results: DataFrame, logs: DataFrame) -> DataFrame:
    """Encounters of each two species per month and format, and the shares that ended with the first knocked out or switched."""
    latest = latest_counts(logs, encounters, ["pokemon", "counter_pokemon", "end"])
    rows = results.select("replay_id", "month", "format_id").join(latest, "replay_id").select("month", "format_id", F.inline("counts"))
    ended = lambda how: F.sum(F.when(F.col("end") == how, F.col("n")).otherwise(0)) / F.sum("n")
    return (rows.groupBy("month", "format_id", "pokemon", "counter_pokemon")
            .agg(F.sum("n").cast("double").alias("score"), ended("ko").alias("ko_pct"), ended("switch").alias("switch_pct")))


def fold_logs(logs: DataFrame) -> DataFrame:
    """Every log copy reduced in place to (replay_id, fetched_at, empty, roster, winner).

    The split event lines are a projected column of their own, so roster and winner
    read them without splitting the text twice.
    """
    staged = logs.select("replay_id", "fetched_at", (F.col("log") == "").alias("empty"),
                         split_events(F.col("log")).alias("parts"))
    return staged.select("replay_id", "fetched_at", "empty", log_roster(F.col("parts")).alias("roster"),
                         log_winner(F.col("parts")).alias("winner"))


def latest_folded(folded: DataFrame) -> DataFrame:
    """The latest fetch per replay_id (copies with equal fetch times are identical)."""
    best = (folded.groupBy("replay_id")
            .agg(F.max_by(F.struct("fetched_at", "empty", "roster", "winner"), "fetched_at").alias("b")))
    return best.select("replay_id", "b.*")


def parsed_logs(logs: DataFrame) -> DataFrame:
    """Latest copy of each replay reduced to (replay_id, fetched_at, empty, roster, winner).

    Every copy is folded where it is read; only the small result is shuffled to
    pick the latest fetch per replay_id.
    """
    return latest_folded(fold_logs(logs))


def replay_month(uploadtime: Column) -> Column:
    """UTC 'yyyy-MM' of epoch seconds; '' when 0 or NULL (independent of the session zone)."""
    day = F.date_from_unix_date(F.floor(uploadtime / 86400).cast("int"))
    return F.when(uploadtime.isNull() | (uploadtime == 0), F.lit("")) \
        .otherwise(F.date_format(day, "yyyy-MM"))


def best_hits(rated: DataFrame) -> DataFrame:
    """Per replay_id, the fields of its hit latest in (format_id, page, pos) order."""
    packed = F.struct("format_id", "rating", "players", "uploadtime")
    return (rated.groupBy("replay_id")
            .agg(F.max_by(packed, F.struct("format_id", "page", "pos")).alias("h"))
            .select("replay_id", "h.*"))


def replay_results(rated: DataFrame, parsed: DataFrame) -> DataFrame:
    """Stored replays plus their roster and winner: one row per rated replay with a roster."""
    docs = parsed.filter(~F.col("empty") & (F.size("roster") > 0))
    j = best_hits(rated).join(docs, "replay_id")
    two = F.col("players").isNotNull() & (F.size("players") >= 2)
    return j.select("replay_id", "format_id", "rating",
                    F.when(two, F.get("players", 0)).otherwise(F.lit("")).alias("player1"),
                    F.when(two, F.get("players", 1)).otherwise(F.lit("")).alias("player2"),
                    "uploadtime", replay_month(F.col("uploadtime")).alias("month"),
                    "roster", "winner")


REPLAY_COLUMNS = ["replay_id", "format_id", "rating", "player1", "player2", "uploadtime", "month"]


def replays(results: DataFrame) -> DataFrame:
    return results.select(*REPLAY_COLUMNS)


def replay_teams(results: DataFrame) -> DataFrame:
    """One row per roster entry of a stored replay; won is 1 on the winning side."""
    r = results.select("replay_id", "winner", F.explode("roster").alias("m"))
    return r.select("replay_id", F.col("m.side").alias("side"), F.col("m.pokemon").alias("pokemon"),
                    F.when(F.col("m.side") == F.col("winner"), 1).otherwise(0).cast("bigint")
                    .alias("won"))


def lineups_from_results(results: DataFrame) -> DataFrame:
    """(replay_id, format_id, month, team), team an array of (side, pokemon, won), within each row."""
    team = F.transform("roster", lambda m: F.struct(
        m["side"].alias("side"), m["pokemon"].alias("pokemon"),
        F.when(m["side"] == F.col("winner"), 1).otherwise(0).cast("bigint").alias("won")))
    return results.select("replay_id", "format_id", "month", team.alias("team"))


def side_rows_from_results(results: DataFrame) -> DataFrame:
    """Team rows with format, month and decided flag, exploded straight from replay results."""
    decided = F.exists("roster", lambda m: m["side"] == F.col("winner"))
    r = results.select("replay_id", "format_id", "month", "winner", decided.alias("decided"),
                       F.explode("roster").alias("m"))
    return r.select("replay_id", "format_id", "month", F.col("m.side").alias("side"),
                    F.col("m.pokemon").alias("pokemon"),
                    F.when(F.col("m.side") == F.col("winner"), 1).otherwise(0).cast("bigint")
                    .alias("won"), F.coalesce("decided", F.lit(False)).alias("decided"))


def nickname_audit(events: DataFrame) -> DataFrame:
    """(label, species) pairs where the roster label differs from the species field."""
    sw = events.filter((F.col("tag") == "switch") & F.col("arg1").contains(": "))
    named = sw.select("replay_id", switch_side(F.col("arg1")).alias("side"),
                      switch_label(F.col("arg1")).alias("label"),
                      F.when(F.col("arg2").isNotNull(),
                             strip(F.substring_index("arg2", ",", 1))).alias("species"))
    kept = named.filter(F.col("side").isNotNull() & (F.col("label") != ""))
    diff = kept.filter(F.col("species").isNull() | (F.col("species") != F.col("label")))
    return (diff.groupBy("label", "species")
            .agg(F.countDistinct("replay_id").alias("replays"), F.count(F.lit(1)).alias("switches")))
