"""Record-level audits of individual games and keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rookhouse.functions.documents import is_json_object, json_path
from rookhouse.functions.times import seconds_between, utc_timestamp
from rookhouse.models.moves import IS_TIMED, build_forward_timeline
from rookhouse.models.profiles import POLL_KEY
from rookhouse.operators.documents import with_document
from rookhouse.operators.frames import project, summarize, union_selected
from rookhouse.operators.iteration import materialize_iteration
from rookhouse.operators.joins import broadcast_if_small, lookup
from rookhouse.quality.checks import check_not_null, check_unique
from rookhouse.session import pin
from rookhouse.sources.schemas import GAME_KEY

_MOVES_PATH = "parsed_pgn.moves"


def failing_keys(
    games: DataFrame, raw_player: DataFrame, raw_archives: DataFrame
) -> DataFrame:
    """Return one row per check and failing key. Key columns that a check doesn't use are null."""
    games = pin(project(games, *GAME_KEY, "uuid", "start_dt", "end_dt"))

    def find_games_with_null(column: str) -> DataFrame:
        return project(check_not_null(games, column), *GAME_KEY, row_count="1L")

    failures = {
        "raw_player_unique": check_unique(raw_player, POLL_KEY),
        "raw_archives_unique": check_unique(raw_archives, POLL_KEY),
        "game_unique": check_unique(games, ["uuid"]),
        "start_not_null": find_games_with_null("start_dt"),
        "end_not_null": find_games_with_null("end_dt"),
        "uuid_not_null": find_games_with_null("uuid"),
    }
    return project(
        union_selected(failures, ["*"], "check_name"),
        "check_name",
        *POLL_KEY,
        "game_url",
        "uuid",
        "row_count",
    )


def timeline_audit(games: DataFrame) -> DataFrame:
    """Audit each live game's timeline for missing rounds, negative move durations and unexplained time."""
    timed_filter = f"FILTER (WHERE {IS_TIMED})"
    rounds = project(
        build_forward_timeline(games),
        "*",
        game_seconds=seconds_between("start_dt", "end_dt"),
    )
    game_metrics = summarize(
        rounds,
        ["game_id", "username", "game_seconds"],
        round_count=f"count(*) {timed_filter}",
        missing_rounds=f"coalesce(max(round) {timed_filter} - count(*) {timed_filter}, 0)",
        negative_moves=" + ".join(
            f"count_if({side}_move_duration_seconds < 0) {timed_filter}"
            for side in ("white", "black")
        ),
        unexplained_seconds=f"CAST(game_seconds - sum(round_duration_seconds) {timed_filter} AS DECIMAL(18,6))",
        finished=f"any(flag_last_round) {timed_filter}",
    )
    is_valid = "coalesce(finished AND missing_rounds = 0 AND negative_moves = 0 AND unexplained_seconds = 0, false)"
    return project(game_metrics, "* EXCEPT (game_seconds, finished)", is_sound=is_valid)


def _flatten_variant_expr(path: str, value: str, depth: int) -> str:
    """Build SQL that flattens a variant to (field, value) pairs up to ``depth``, hashing the moves as one value."""
    text = f"IF({path} = '{_MOVES_PATH}', md5(CAST({value} AS STRING)), CAST({value} AS STRING))"
    leaf = f"array(struct({path} AS field, {text} AS value))"
    if not depth:
        return leaf
    entry = f"member_{depth}"
    entries = f"map_entries({json_path(value, '$', 'MAP<STRING, VARIANT>')})"
    nested = _flatten_variant_expr(
        f"concat_ws('.', nullif({path}, '$'), {entry}.key)", f"{entry}.value", depth - 1
    )
    flattened = f"flatten(transform({entries}, {entry} -> {nested}))"
    return f"IF({is_json_object(value)} AND {path} != '{_MOVES_PATH}', {flattened}, {leaf})"


def copy_conflicts(raw_games: DataFrame) -> DataFrame:
    """Return one row per distinct game and field that differs between its stored copies or is missing from some.

    Compares the stored end time and every payload field, declared or not, identified by its dotted
    path. Only games whose copies differ in payload text or end time are parsed.
    """
    row_hash = "xxhash64(payload, end_time_utc)"
    copy_stats = summarize(
        raw_games,
        ["game_url"],
        copies="count(*)",
        differ=f"min({row_hash}) != max({row_hash})",
    )
    conflicting_games, metrics = materialize_iteration(
        copy_stats.filter("differ"), games="count(*)"
    )
    copies = lookup(
        raw_games,
        broadcast_if_small(conflicting_games, metrics["games"]),
        ["game_url"],
        "inner",
    )
    end_time = f"struct('end_time_utc' AS field, CAST({utc_timestamp('end_time_utc')} AS STRING) AS value)"
    fields = f"""array_append({_flatten_variant_expr("'$'", "document", depth=3)}, {end_time})"""
    field_stats = summarize(
        with_document(copies, "VARIANT").selectExpr(
            "game_url", "copies", f"inline_outer({fields})"
        ),
        ["game_url", "field", "copies"],
        copies_with_value="count(value)",
        least_value="min(value)",
        greatest_value="max(value)",
    )
    return field_stats.filter(
        "least_value != greatest_value OR copies_with_value BETWEEN 1 AND copies - 1"
    )
