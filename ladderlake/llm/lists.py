"""Address filters whose lists change over time: each capture is judged by the list of its own day.

List entries are dated events that add or remove a host name. They become validity intervals, and
every capture is joined with the entries for its host and parent domains that were in force when it
was fetched.
"""

from pyspark.sql import DataFrame, Window, functions as F

from .frames import set_apart, with_key_check

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(pattern, valid_from, valid_to) from dated entries (pattern, listed_at, action 'add' or 'remove').

    An interval is open at its end (null) while nothing later is said of the pattern. Of events at
    one instant a removal counts. Rows with nulls, and other actions, are left out.
    """
    events = (entries.filter("pattern IS NOT NULL AND listed_at IS NOT NULL AND action IN ('add', 'remove')")
              .groupBy(F.lower("pattern").alias("pattern"), "listed_at").agg(F.max("action").alias("action")))
    later = F.lead("listed_at").over(Window.partitionBy("pattern").orderBy("listed_at"))
    return events.withColumn("valid_to", later).filter("action = 'add'").select("pattern", F.col("listed_at").alias("valid_from"), "valid_to")


def parent_domains(host: str = "host"):
    """The host itself and each parent domain down to two labels."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """`captures` (url, fetched_at, ...) with `host`, `blocked` and `blocked_by`, the patterns in force.

    A capture without a host or a time is never blocked. Repeated captures each keep their row; input
    columns named like the added ones are replaced.
    """
    added = ["host", "blocked", "blocked_by"]
    captures, columns = set_apart(captures, ["url", "fetched_at"], added)
    captures = captures.withColumn("host", F.lower(F.nullif(F.regexp_extract("url", HOST, 1), F.lit(""))))
    hosts = captures.select("host").filter("host IS NOT NULL").distinct().select("host", F.explode(parent_domains()).alias("pattern"))
    # One row for each host that any list names, with the intervals of its own entries.
    listed = hosts.join(validity_intervals(entries), "pattern").groupBy("host").agg(F.collect_list(F.struct("pattern", "valid_from", "valid_to")).alias("listings"))
    then = F.col("fetched_at")
    in_force = F.filter("listings", lambda x: (x["valid_from"] <= then) & (x["valid_to"].isNull() | (then < x["valid_to"])))
    patterns = F.coalesce(F.array_sort(F.array_distinct(F.transform(in_force, lambda x: x["pattern"]))), F.array().cast("array<string>"))
    joined = with_key_check(captures, "host").join(with_key_check(listed, "host"), ["host", "key_check"], "left")
    return joined.withColumn("blocked_by", patterns).withColumn("blocked", F.size("blocked_by") > 0).select(*columns, *added)
