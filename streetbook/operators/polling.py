"""Detect new versions of snapshot feeds from saved HTTP responses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from streetbook.functions import responses
from streetbook.functions.responses import OFFERS_SNAPSHOT
from streetbook.functions.times import utc_date
from streetbook.operators.relational import aggregate, lookup


def parse_responses(fetches: DataFrame) -> DataFrame:
    """Replace ``headers`` with the ``http_status`` and ``version`` parsed from them."""
    return fetches.selectExpr(
        "* EXCEPT (headers)",
        f"{responses.http_status('headers')} AS http_status",
        f"{responses.version('headers')} AS version",
    )


def last_loads(load_log: DataFrame) -> DataFrame:
    """Return each feed's latest log row by ``load_id``, with its total number of ``loads``."""
    columns = [
        "load_id",
        *(column for column in load_log.columns if column not in ("feed", "load_id")),
    ]
    latest = aggregate(
        load_log, ["feed"], last=f"max(struct({', '.join(columns)}))", loads="count(*)"
    )
    return latest.selectExpr("feed", "last.*", "loads")


def get_stored_versions(load_log: DataFrame) -> DataFrame:
    """Return the most recently loaded version of each ``feed`` as ``stored_version``."""
    return last_loads(load_log).selectExpr("feed", "lm AS stored_version")


def with_stored_version(df: DataFrame, load_log: DataFrame) -> DataFrame:
    """Add ``stored_version``: the most recently loaded version of each row's feed, or null if never loaded."""
    return lookup(df, get_stored_versions(load_log), ["feed"])


def apply_version_gate(checks: DataFrame, load_log: DataFrame) -> DataFrame:
    """Flag which parsed responses should be loaded, evaluating each independently.

    ``admit`` accepts any snapshot version other than the stored one; ``admit_forced`` also accepts the stored one.
    """
    return with_stored_version(checks, load_log).selectExpr(
        *checks.columns,
        "stored_version",
        f"{OFFERS_SNAPSHOT} AND NOT version <=> stored_version AS admit",
        f"{OFFERS_SNAPSHOT} AS admit_forced",
    )


def aggregate_daily_health(checks: DataFrame) -> DataFrame:
    """Count parsed responses by outcome for each host and UTC day. Also supports streaming DataFrames."""
    return aggregate(
        checks.selectExpr("*", f"{utc_date('fetched_at')} AS fetch_day"),
        ["fetch_day", "hostname"],
        checks="count(*)",
        valid=f"count_if({OFFERS_SNAPSHOT})",
        no_version="count_if(http_status = 200 AND version IS NULL)",
        bad_status="count_if(http_status != 200)",
        no_status="count_if(http_status IS NULL)",
    )
