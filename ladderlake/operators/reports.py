"""Text reports to tables: usage, leads, metagame and the battle total.

Input of every parser is the output of `scan_reports` for its kind: one row per
snapshot with the chosen `body`. Lines are exploded with their position so that
"a repeated name keeps its later line" is decided by position, not by chance.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import PY_WHITESPACE, WORD, WS, int_or_zero, lines, pct_or_zero, py_float, \
    py_int, strip

K = ["month", "format_id", "elo_tier"]

# Marker of the table header line; rows count only after its first occurrence.
HEADER_MARK = "| Rank | Pokemon"
# Separator lines: '+', optional white space, '---'.
SEPARATOR = "^\\+" + WS + "*---"
# Metagame share line, matched from column 0: name, dot leader of 3+, share, '%'.
_WS_CHARS = WS[1:-1]
METAGAME_LINE = ("^(" + WORD + "[\\p{L}\\p{Nd}_" + _WS_CHARS + "-]*?)\\.{3,}" + WS
                 + "*([\\d.]+)%")
# Battle total line; only the leading digit run counts.
TOTAL_LINE = "Total battles:" + WS + "*(\\d+)"


def _lines_and_header(docs: DataFrame) -> DataFrame:
    """(K, _hdr, line_no, line): each report's lines with the place of its first header line, from 1 (0: none).

    The header is looked for before the lines become rows: once for a report, not once for each line.
    """
    header_at = F.array_position(F.transform("_lines", lambda l: F.instr(l, HEADER_MARK) > 0), True)
    split = docs.select(*K, lines("body").alias("_lines")).select("*", header_at.alias("_hdr"))
    return split.select(*K, "_hdr", F.posexplode("_lines").alias("line_no", "line"))


def _table_lines(docs: DataFrame, min_fields: int) -> DataFrame:
    """Data lines of an ASCII report table as (K, line_no, fields)."""
    exploded = _lines_and_header(docs)
    rows = exploded.filter((F.col("_hdr") > 0) & (F.col("line_no") + 1 > F.col("_hdr"))
                           & (F.instr("line", HEADER_MARK) == 0)
                           & ~F.col("line").rlike(SEPARATOR))
    fields = F.split(F.col("line"), "\\|", -1)
    return (rows.select(*K, "line_no", fields.alias("f"))
            .filter(F.size("f") >= min_fields))


def _field(i):
    return strip(F.get(F.col("f"), i))


def _keep_later(rows: DataFrame, key: list, value_cols: list) -> DataFrame:
    """One row per key: the one from the later line."""
    packed = F.struct(*value_cols)
    return (rows.groupBy(*key)
            .agg(F.max_by(packed, F.col("line_no")).alias("_v"))
            .select(*key, "_v.*"))


def usage_stats(docs: DataFrame) -> DataFrame:
    """Usage table rows: one typed row per pokemon; unreadable numbers are 0."""
    t = _table_lines(docs, 7)
    parsed = (t.select(*K, "line_no",
                       py_int(_field(1)).alias("rank"),
                       _field(2).alias("pokemon"),
                       pct_or_zero(_field(3)).alias("usage_pct"),
                       int_or_zero(_field(4)).alias("raw_count"),
                       pct_or_zero(_field(5)).alias("raw_pct"),
                       int_or_zero(_field(6)).alias("real_count"),
                       pct_or_zero(_field(7)).alias("real_pct"))
              .filter(F.col("rank").isNotNull()))
    return _keep_later(parsed, K + ["pokemon"],
                       ["rank", "usage_pct", "raw_count", "raw_pct", "real_count", "real_pct"])


def leads(docs: DataFrame) -> DataFrame:
    """Leads table rows: rank, pokemon, share of leads and raw count."""
    t = _table_lines(docs, 5)
    parsed = (t.select(*K, "line_no",
                       py_int(_field(1)).alias("rank"),
                       _field(2).alias("pokemon"),
                       pct_or_zero(_field(3)).alias("usage_pct"),
                       int_or_zero(_field(4)).alias("raw_count"))
              .filter(F.col("rank").isNotNull()))
    return _keep_later(parsed, K + ["pokemon"], ["rank", "usage_pct", "raw_count"])


def metagame(docs: DataFrame) -> DataFrame:
    """Playstyle shares from dot-leader lines; indented and histogram lines give nothing."""
    exploded = docs.select(*K, F.posexplode(lines("body")).alias("line_no", "line"))
    m = exploded.filter(F.col("line").rlike(METAGAME_LINE))
    parsed = (m.select(*K, "line_no",
                       strip(F.regexp_extract("line", METAGAME_LINE, 1)).alias("playstyle"),
                       py_float(F.regexp_extract("line", METAGAME_LINE, 2)).alias("usage_pct"))
              .filter(F.col("usage_pct").isNotNull()))
    return _keep_later(parsed, K + ["playstyle"], ["usage_pct"])


def judged_lines(docs: DataFrame, kind: str) -> DataFrame:
    """Every line of a text report that gives a row or should have: K, line_no, line, reason.

    `reason` is NULL for a line that loads as it stands. Otherwise it is the first that applies: 'early' (a row before the
    header), 'fields' (too few), 'rank' (no integer), 'share' (a playstyle's share that gives no row),
    'repeated' (a later line has the same name) or 'number' (loaded with a 0 for a missing or unreadable
    number). Lines that don't look like rows are left out.
    """
    if kind == "metagame":
        each = docs.select(*K, F.posexplode(lines("body")).alias("line_no", "line"))
        share = py_float(F.regexp_extract("line", METAGAME_LINE, 2))
        row = F.col("line").rlike(METAGAME_LINE) & share.isNotNull()
        judged = (each.filter(row | strip("line").endswith("%"))
                  .select("*", F.when(~row, "share").alias("refused"), strip(F.regexp_extract("line", METAGAME_LINE, 1)).alias("name"), F.lit(False).alias("zeroed")))
    else:
        each = (_lines_and_header(docs).withColumnRenamed("_hdr", "header")
                .filter(F.col("line").contains("|") & (F.instr("line", HEADER_MARK) == 0) & ~F.col("line").rlike(SEPARATOR))
                .withColumn("f", F.split("line", "\\|", -1)))
        short = F.size("f") < {"usage": 7, "leads": 5}[kind]
        no_rank = py_int(_field(1)).isNull()
        early = (F.col("header") == 0) | (F.col("line_no") + 1 < F.col("header"))
        percent = lambda i: py_float(F.regexp_replace(_field(i), "%+$", "")).isNull()
        count = lambda i: py_int(F.regexp_replace(_field(i), ",", "")).isNull()
        zeroed = percent(3) | count(4)
        if kind == "usage":
            zeroed = zeroed | percent(5) | count(6) | percent(7)
        judged = (each.filter(~early | ~(short | no_rank))
                  .select(*K, "line_no", "line", F.when(early, "early").when(short, "fields").when(no_rank, "rank").alias("refused"), _field(2).alias("name"), zeroed.alias("zeroed")))
    loads = F.col("refused").isNull()
    last = F.max(F.when(loads, F.col("line_no"))).over(Window.partitionBy(*K, F.when(loads, F.col("name")), loads))
    reason = F.when(~loads, F.col("refused")).when(F.col("line_no") < last, "repeated").when(F.col("zeroed"), "number")
    return judged.select(*K, F.col("line_no").cast("long").alias("line_no"), "line", reason.alias("reason"))


def battle_totals(docs: DataFrame) -> DataFrame:
    """The `Total battles:` figure of each usage report (last matching line), NULL if none."""
    found = F.filter(F.transform(lines("body"), lambda l: F.regexp_extract(l, TOTAL_LINE, 1)),
                     lambda x: x != "")
    return docs.select(*K, F.try_element_at(found, F.lit(-1)).try_cast("bigint")
                       .alias("total_battles"))


__all__ = ["usage_stats", "leads", "metagame", "battle_totals", "PY_WHITESPACE"]


# Reference SQL (DuckDB) of the report parsers, used by the tests as independent statements.
# CHOSEN_FILES_SQL picks the file of each snapshot; the parsers read its lines.
def _chosen_files_sql(kind):
    ext = "json" if kind == "chaos" else "txt"
    pat = f"'^{kind}/(\\d{{4}}-\\d{{2}})/([^/]+)-(\\d+)\\.{ext}(\\.gz)?$'"
    return f"""
  chosen AS (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY month, format_id, elo_tier
                                   ORDER BY is_gz, modified_at DESC NULLS LAST, body DESC) AS rn
      FROM (SELECT regexp_extract(path, {pat}, 1) AS month,
                   regexp_extract(path, {pat}, 2) AS format_id,
                   TRY_CAST(regexp_extract(path, {pat}, 3) AS BIGINT) AS elo_tier,
                   regexp_extract(path, {pat}, 4) <> '' AS is_gz, path, modified_at, body,
                   count(*) OVER (PARTITION BY regexp_extract(path, {pat}, 1),
                                  regexp_extract(path, {pat}, 2),
                                  regexp_extract(path, {pat}, 3)) AS copies
            FROM {kind}_reports WHERE regexp_full_match(path, {pat})))
    WHERE rn = 1 AND elo_tier IS NOT NULL),
  numbered AS (
    SELECT month, format_id, elo_tier,
           list_position(list_transform(arr, lambda x: contains(x, '| Rank | Pokemon')), true) AS hdr,
           generate_subscripts(arr, 1) AS i, unnest(arr) AS line
    FROM (SELECT *, regexp_split_to_array(body, '\\r\\n|\\r|\\n') AS arr FROM chosen)),
  cells AS (
    SELECT month, format_id, elo_tier, i,
           list_transform(string_split(line, '|'), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')) AS p
    FROM numbered
    WHERE hdr IS NOT NULL AND i > hdr AND NOT contains(line, '| Rank | Pokemon')
      AND NOT regexp_matches(line, '^\\+\\s*---'))"""


def _int_sql(e):
    return f"CASE WHEN regexp_full_match({e}, '[+-]?\\d+') THEN TRY_CAST({e} AS BIGINT) END"


def _num_sql(e):
    return f"TRY_CAST(regexp_replace({e}, '%+$', '') AS DOUBLE)"


USAGE_STATS_SQL = f"""
WITH {_chosen_files_sql("usage")},
  rows AS (
    SELECT month, format_id, elo_tier, i, p[3] AS pokemon, {_int_sql("p[2]")} AS rank,
           coalesce({_num_sql("p[4]")}, 0) AS usage_pct,
           coalesce({_int_sql("replace(p[5], ',', '')")}, 0) AS raw_count,
           coalesce({_num_sql("p[6]")}, 0) AS raw_pct,
           coalesce({_int_sql("replace(p[7], ',', '')")}, 0) AS real_count,
           coalesce({_num_sql("p[8]")}, 0) AS real_pct
    FROM cells WHERE len(p) >= 7)
SELECT month, format_id, elo_tier, pokemon,
       arg_max(rank, i) AS rank, arg_max(usage_pct, i) AS usage_pct,
       arg_max(raw_count, i) AS raw_count, arg_max(raw_pct, i) AS raw_pct,
       arg_max(real_count, i) AS real_count, arg_max(real_pct, i) AS real_pct
FROM rows WHERE rank IS NOT NULL
GROUP BY month, format_id, elo_tier, pokemon
"""

LEADS_SQL = f"""
WITH {_chosen_files_sql("leads")},
  rows AS (
    SELECT month, format_id, elo_tier, i, p[3] AS pokemon, {_int_sql("p[2]")} AS rank,
           coalesce({_num_sql("p[4]")}, 0) AS usage_pct,
           coalesce({_int_sql("replace(p[5], ',', '')")}, 0) AS raw_count
    FROM cells WHERE len(p) >= 5)
SELECT month, format_id, elo_tier, pokemon, arg_max(rank, i) AS rank,
       arg_max(usage_pct, i) AS usage_pct, arg_max(raw_count, i) AS raw_count
FROM rows WHERE rank IS NOT NULL
GROUP BY month, format_id, elo_tier, pokemon
"""

BATTLE_TOTALS_SQL = f"""
WITH {_chosen_files_sql("usage")}
SELECT month, format_id, elo_tier,
       TRY_CAST(list_filter(list_transform(regexp_split_to_array(body, '\\r\\n|\\r|\\n'),
                                           lambda x: regexp_extract(x, 'Total battles:\\s*(\\d+)', 1)),
                            lambda x: x <> '')[-1] AS BIGINT) AS total_battles
FROM chosen
"""

_METAGAME_LINE_RE2 = "'^([\\pL\\p{Nd}_][\\pL\\p{Nd}_\\s-]*?)\\.{3,}\\s*([\\d.]+)%'"

METAGAME_SQL = f"""
WITH {_chosen_files_sql("metagame")},
  shares AS (
    SELECT month, format_id, elo_tier, i,
           regexp_replace(regexp_extract(line, {_METAGAME_LINE_RE2}, 1), '^\\s+|\\s+$', '', 'g') AS playstyle,
           TRY_CAST(regexp_extract(line, {_METAGAME_LINE_RE2}, 2) AS DOUBLE) AS usage_pct
    FROM numbered WHERE regexp_matches(line, {_METAGAME_LINE_RE2}))
SELECT month, format_id, elo_tier, playstyle, arg_max(usage_pct, i) AS usage_pct
FROM shares WHERE usage_pct IS NOT NULL
GROUP BY month, format_id, elo_tier, playstyle
"""
