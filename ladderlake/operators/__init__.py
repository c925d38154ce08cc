"""DataFrame -> DataFrame jobs: parsers, discovery, replays, audits and analytics."""
