"""Fixed parameters of the statistics layout."""

# Rating tiers ("elo tiers") that discovery accepts, in ascending order.
ALLOWED_TIERS = (0, 1500, 1630, 1695, 1760, 1825)

# First report month of the ninth generation; earlier months are ignored.
FIRST_MONTH = "2022-11"

# Every format id of interest starts with this prefix; its generation number.
FORMAT_PREFIX = "gen9"
GENERATION = 9

# The four kinds of monthly report and the file extension each uses.
REPORT_KINDS = ("usage", "leads", "metagame", "chaos")
KIND_EXTENSION = {"usage": "txt", "leads": "txt", "metagame": "txt", "chaos": "json"}

# Replays worth fetching have at least this rating (a missing rating counts as 0).
MIN_REPLAY_RATING = 1500

# Default snapshot for single-snapshot reports.
DEFAULT_SNAPSHOT = ("2026-06", "gen9ou", 0)

# Replay tables are partitioned by a hash bucket of replay_id so that an upsert
# rewrites only the buckets it touches. Fixed for the life of a warehouse.
REPLAY_BUCKETS = 64
