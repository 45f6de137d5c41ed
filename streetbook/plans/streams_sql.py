"""DuckDB SQL equivalents of the jobs in :mod:`streetbook.plans.streams`."""

from streetbook.plans.shared_sql import build_house_ctes, build_query

STREAM_OBJECTS_SYNC = build_query("""
    SELECT * EXCLUDE (release_no), min(release_no) OVER same_key AS first_release, release_no AS last_release,
        release_no = max(release_no) OVER () AS live
    FROM all_objects WINDOW same_key AS (PARTITION BY code, status)
    QUALIFY release_no = max(release_no) OVER same_key""")

STREAM_HOUSE_INDEX = build_query(
    "SELECT * EXCLUDE (release_no) FROM upserted_house_index",
    upserted_blocks="""
        SELECT * REPLACE (3 AS release_no)
        FROM (FROM all_blocks QUALIFY release_no = max(release_no) OVER (PARTITION BY code, code_ext))""",
    **build_house_ctes("upserted", "upserted_blocks"),
)

STREAM_VERSION_GATE = build_query("""
    SELECT f.*, version NOTNULL AND version IS DISTINCT FROM lm AS load_due
    FROM (
        SELECT feed, count(*) AS checks, max(fetched_at) AS last_checked_at,
            last(version ORDER BY fetched_at, fetch_id) FILTER (good) AS version
        FROM read_fetches GROUP BY feed) f
    LEFT JOIN last_loads USING (feed)""")

STREAM_FETCH_HEALTH = build_query("""
    SELECT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day, hostname, count(*) AS checks,
        count(*) FILTER (good) AS valid, count(*) FILTER (http_status = 200 AND NOT good) AS no_version,
        count(*) FILTER (http_status <> 200) AS bad_status, count(*) FILTER (http_status IS NULL) AS no_status
    FROM read_fetches GROUP BY ALL""")

STREAM_ENTRY_CHECK = build_query("""
    SELECT make_timestamp(epoch_us(entered_at))::DATE AS entry_day, region_code, verdict, count(*) AS entries
    FROM checked_entries GROUP BY ALL""")
