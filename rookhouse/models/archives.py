"""The monthly game archives that the site lists for each player."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rookhouse.functions.chess import archive_month
from rookhouse.functions.text import surrogate_key
from rookhouse.functions.times import utc_timestamp
from rookhouse.operators.documents import explode_array, with_document
from rookhouse.operators.extremes import get_first_row_per_key
from rookhouse.operators.frames import project


def _parse_latest_archive_lists(
    raw_archives: DataFrame, prefer_success: bool
) -> DataFrame:
    precedence = "payload IS NULL" if prefer_success else "payload IS NOT NULL"
    selected_polls = get_first_row_per_key(
        raw_archives, ["username"], [precedence, "ingested_at_utc DESC"]
    )
    return with_document(selected_polls, "STRUCT<archives: ARRAY<STRING>>")


def explode_archives(raw_archives: DataFrame, prefer_success: bool) -> DataFrame:
    """Return one row per archive URL in each player's selected poll. Only that poll is parsed.

    ``prefer_success`` selects the latest poll with a non-null payload. Otherwise, any failed poll
    takes precedence and the player has no output rows.
    """
    return project(
        explode_array(
            _parse_latest_archive_lists(raw_archives, prefer_success),
            "document.archives",
            "archive_index",
            "archive_url",
        ),
        "username",
        "archive_index",
        "archive_url",
        "ingested_at_utc",
        archive_month=archive_month("archive_url"),
        archive_count="size(document.archives)",
    )


def game_archives(raw_archives: DataFrame, prefer_success: bool = False) -> DataFrame:
    """Return each player's archives with their months and flag the most recent. Null months sort as latest."""
    month = archive_month("url")
    key = surrogate_key("username", "url")
    archive_struct = (
        f"struct(-unix_date({month}) AS age, {key} AS id, url, {month} AS month)"
    )
    newest_first = f"sort_array(transform(document.archives, url -> {archive_struct}))"
    return project(
        explode_array(
            _parse_latest_archive_lists(raw_archives, prefer_success),
            newest_first,
            "place",
            "archive",
        ),
        "archive.id",
        "username",
        ingested_dt=utc_timestamp("ingested_at_utc"),
        archive_url="archive.url",
        archive_month="archive.month",
        flag_most_recent_archive="place = 0",
    )


def last_archives(raw_archives: DataFrame, count: int = 2) -> DataFrame:
    """Return the last ``count`` URLs in each player's latest archive list, for fetching recent games."""
    recent_archives = explode_archives(raw_archives, prefer_success=True).filter(
        f"archive_index >= archive_count - {count}"
    )
    return recent_archives.drop("archive_month", "archive_count")
