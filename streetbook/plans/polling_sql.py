"""DuckDB reference queries for :mod:`streetbook.plans.polling`."""

from streetbook.plans.shared_sql import build_query

FETCH_METADATA = build_query(
    "SELECT fetch_id, feed, http_status, version FROM read_fetches"
)

LATEST_VERSION = build_query("FROM last_loads")

VERSION_GATE = build_query("""
    SELECT fetch_id, feed, http_status, version, lm AS stored_version,
        good AND version IS DISTINCT FROM lm AS admit, good AS admit_forced
    FROM read_fetches LEFT JOIN last_loads USING (feed)""")
