"""Move-by-move timelines, reconstructed from each game's clock readings.

All rounds of a game are in one document, so order-dependent values are computed on arrays within
the game's row before exploding. This builds the largest tables in the warehouse without a shuffle
and lets the same code run on streaming DataFrames.

Clocks and time controls may be arbitrarily large. Large values become null only on type overflow.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from rookhouse.functions.arrays import suffix_sums, running_sums, total
from rookhouse.functions.chess import (
    clock_to_duration,
    clock_to_seconds,
    seconds_to_clock,
)
from rookhouse.functions.logic import conditional
from rookhouse.functions.text import surrogate_key
from rookhouse.functions.times import (
    MAX_DURATION,
    ZERO_DURATION,
    duration_to_seconds,
    seconds_between,
    try_duration,
)
from rookhouse.models.games import IS_DAILY, IS_LIVE, ROUND_TYPE
from rookhouse.operators.frames import project, union_by_name

# Placeholders for black's move and clock when black did not complete the last round.
NO_MOVE = "TERMINAL"
STOPPED_CLOCK = "0:00:00.0"

IS_TIMED = "white_clock IS NOT NULL"
"""Only rounds with a white clock reading are included in the move tables."""

LIVE_MOVE_COLUMNS = tuple("""
    id game_id round flag_first_round flag_last_round round_start_dt round_end_dt round_duration_seconds
    white_move black_move white_move_duration_seconds black_move_duration_seconds white_clock black_clock
    white_remaining_seconds black_remaining_seconds
    """.split())
MOVE_COLUMNS = tuple("""
    id game_id username round white_clock black_clock white_move black_move round_start_dt round_end_dt
    flag_first_round flag_last_round white_remaining_seconds black_remaining_seconds
    white_move_duration_seconds black_move_duration_seconds round_duration_seconds
    """.split())

_ROUND_NUMBERS = "try_cast(map_keys(moves) AS ARRAY<INT>)"
_NUMBERED_ROUNDS = f"CAST(arrays_zip({_ROUND_NUMBERS}, map_values(moves)) AS ARRAY<STRUCT<round: INT, sides: {ROUND_TYPE}>>)"
ORDERED_ROUNDS = (
    f"filter(sort_array({_NUMBERED_ROUNDS}), played -> played.round IS NOT NULL)"
)
"""A game's ``moves`` as an array of (round, sides) structs, sorted by round number."""

_BASE_TIME = try_duration("time_control_seconds")
_INCREMENT = try_duration("time_control_increment_seconds")
# With clocks and increments within these bounds, summing clock deltas cannot overflow at any array length.
_MAX_SAFE_CLOCK = "INTERVAL '1000000 00:00:00' DAY TO SECOND"
_MAX_SAFE_INCREMENT = "INTERVAL '0 00:30:00' DAY TO SECOND"


def was_played(move_column: str) -> str:
    """Return a predicate that checks for an actual move rather than the ``NO_MOVE`` placeholder."""
    return f"({move_column} != '{NO_MOVE}')"


def _clock_readings_expr(side: str) -> str:
    return f"transform(sides.{side}.clock, clock -> {clock_to_duration('clock')})"


def _round_start_expr(index: str, elapsed: str) -> str:
    """Return an expression for a live round's start time; null if it is the first recorded but not the first played."""
    offset_start = f"try_add(start_dt, {elapsed})"
    return f"CASE WHEN {index} > 0 THEN {offset_start} WHEN get(numbers, 0) <= 1 THEN start_dt END"


def _move_duration_expr(side: str, index: str) -> str:
    previous_clock = (
        f"IF(get(numbers, {index}) = 1, base_time, get({side}_readings, {index} - 1))"
    )
    return f"coalesce(try_add(try_subtract({previous_clock}, get({side}_readings, {index})), increment), {ZERO_DURATION})"


def _elapsed_before_round_expr(index: str, fallback_sum: str) -> str:
    """Return an expression for the total duration of all earlier rounds.

    With complete clocks the intermediate readings cancel out, so ``fallback_sum`` is not needed.
    """
    remaining_time = (
        f"get(white_readings, {index} - 1) + get(black_readings, {index} - 1)"
    )
    allotted_time = f"base_time + base_time + (increment + increment) * {index}"
    return conditional(
        "is_unbroken",
        f"{allotted_time} - ({remaining_time})",
        f"nullif({fallback_sum}, {MAX_DURATION})",
    )


def _has_complete_clocks() -> str:
    """Return a predicate for live games that start at round 1 and have valid clocks in every round before the last."""
    conditions = [
        "get(numbers, 0) = 1",
        "get(numbers, 1) > 1",
        f"base_time BETWEEN {ZERO_DURATION} AND {_MAX_SAFE_CLOCK}",
    ]
    conditions.append(f"increment BETWEEN {ZERO_DURATION} AND {_MAX_SAFE_INCREMENT}")
    for readings in ("white_readings", "black_readings"):
        # Null check: array_contains returns null if the value is absent and any element is null.
        conditions.append(
            f"NOT array_contains(slice({readings}, 1, greatest(last_place, 0)), {MAX_DURATION})"
        )
        conditions.append(f"array_max({readings}) <= {_MAX_SAFE_CLOCK}")
    return f"coalesce({' AND '.join(conditions)}, false)"


class _TimingExprs(NamedTuple):
    """Timing expressions for one game type, evaluated first per game and then per element of ``sides``."""

    per_game: dict[str, str]
    per_round: dict[str, str]


def _build_live_timing() -> _TimingExprs:
    """Build the timing expressions for live games.

    Live clocks show remaining time, so a move's duration is the decrease in its side's clock plus the
    increment. The last round ends with the game, and any of it that white did not use is attributed to black.
    """
    round_duration = f"try_add({_move_duration_expr('white', 'place')}, {_move_duration_expr('black', 'place')})"
    elapsed_before_last = _elapsed_before_round_expr(
        "last_place",
        total("slice(round_thinks, 1, greatest(last_place, 0))", ZERO_DURATION),
    )
    last_round_duration = (
        f"try_subtract(end_dt, {_round_start_expr('last_place', elapsed_before_last)})"
    )
    is_all_timed = "is_unbroken AND get(sides, last_place).white.clock IS NOT NULL"
    timed_sides = conditional(
        is_all_timed, "sides", "filter(sides, played -> played.white.clock IS NOT NULL)"
    )
    remaining_seconds = (
        f"{clock_to_seconds('black_clock_before_last')} - last_black_seconds"
    )
    is_zero_duration = "last_black_seconds = 0"
    is_clock_missing = "get(sides, last_place).black.clock IS NULL"
    last_reading = duration_to_seconds("get(black_readings, last_place)")
    imputed_seconds = f"try_cast({conditional(is_zero_duration, '0', remaining_seconds)} AS DECIMAL(18,6))"
    imputed_clock = conditional(
        is_zero_duration, f"'{STOPPED_CLOCK}'", seconds_to_clock("last_black_remaining")
    )
    per_game = {
        "base_time": _BASE_TIME,
        "increment": _INCREMENT,
        "reordered": conditional(
            f"{_ROUND_NUMBERS} = sequence(1, size(moves))", "NULL", ORDERED_ROUNDS
        ),
        "numbers": "coalesce(reordered.round, sequence(1, array_size(map_keys(moves))))",
        "sides": "coalesce(reordered.sides, map_values(moves))",
        "last_place": "size(sides) - 1",
        "white_readings": _clock_readings_expr("white"),
        "black_readings": _clock_readings_expr("black"),
        "is_unbroken": _has_complete_clocks(),
        "round_thinks": conditional(
            "is_unbroken",
            "NULL",
            f"transform(numbers, (number, place) -> {round_duration})",
        ),
        "elapsed": conditional(
            "is_unbroken", "NULL", running_sums("round_thinks", MAX_DURATION)
        ),
        "black_clock_before_last": conditional(
            is_clock_missing, f"try_element_at({timed_sides}, -2).black.clock"
        ),
        # Computed independently of the running sums, so reports that only need durations can skip those sums.
        "last_black_seconds": duration_to_seconds(
            f"try_subtract({last_round_duration}, {_move_duration_expr('white', 'last_place')})"
        ),
        "last_black_remaining": conditional(
            is_clock_missing, imputed_seconds, last_reading
        ),
        "last_black_clock": f"coalesce(get(sides, last_place).black.clock, {imputed_clock})",
    }
    total_think_time = "try_add(white_think, black_think)"
    per_round = {
        "white_think": conditional("place >= 0", _move_duration_expr("white", "place")),
        "black_think": conditional("place >= 0", _move_duration_expr("black", "place")),
        "round_start_dt": _round_start_expr(
            "place", _elapsed_before_round_expr("place", "get(elapsed, place - 1)")
        ),
        "round_end_dt": conditional(
            "flag_last_round", "end_dt", f"try_add(round_start_dt, {total_think_time})"
        ),
        "round_duration_seconds": conditional(
            "flag_last_round OR round_end_dt IS NULL",
            seconds_between("round_start_dt", "round_end_dt"),
            duration_to_seconds(total_think_time),
        ),
        "white_move_duration_seconds": duration_to_seconds("white_think"),
        "black_move_duration_seconds": conditional(
            "flag_last_round", "last_black_seconds", duration_to_seconds("black_think")
        ),
        "white_remaining_seconds": duration_to_seconds("get(white_readings, place)"),
        "black_remaining_seconds": conditional(
            "flag_last_round",
            "last_black_remaining",
            duration_to_seconds("get(black_readings, place)"),
        ),
        "black_clock": conditional(
            "flag_last_round", "last_black_clock", "played.black.clock"
        ),
    }
    return _TimingExprs(per_game, per_round)


def _build_daily_timing() -> _TimingExprs:
    """Build the timing expressions for daily games.

    Daily clocks show the time spent on each move, and only the game's end time is reliable.
    """
    round_duration = f"try_add(white, coalesce(black, {ZERO_DURATION}))"
    per_game = {
        "base_time": _BASE_TIME,
        "reordered": conditional(
            IS_DAILY,
            f"filter({ORDERED_ROUNDS}, played -> played.sides.white.clock IS NOT NULL)",
        ),
        "numbers": "reordered.round",
        "sides": "reordered.sides",
        "last_place": "size(sides) - 1",
        "white_readings": _clock_readings_expr("white"),
        "black_readings": _clock_readings_expr("black"),
        "round_thinks": f"zip_with(white_readings, black_readings, (white, black) -> {round_duration})",
        "until_end": suffix_sums("round_thinks", MAX_DURATION),
    }
    per_round = {
        "white_think": "get(white_readings, place)",
        "black_think": conditional(
            "place >= 0", f"coalesce(get(black_readings, place), {ZERO_DURATION})"
        ),
        "round_start_dt": f"try_subtract(end_dt, nullif(get(until_end, place), {MAX_DURATION}))",
        "round_end_dt": "try_add(round_start_dt, get(round_thinks, place))",
        "round_duration_seconds": duration_to_seconds("get(round_thinks, place)"),
        "white_move_duration_seconds": duration_to_seconds("white_think"),
        "black_move_duration_seconds": duration_to_seconds("black_think"),
        "white_remaining_seconds": duration_to_seconds("base_time - white_think"),
        "black_remaining_seconds": duration_to_seconds("base_time - black_think"),
        "black_clock": f"coalesce(played.black.clock, IF(flag_last_round, '{STOPPED_CLOCK}', NULL))",
    }
    return _TimingExprs(per_game, per_round)


def _merge_by_time_class(live: dict[str, str], daily: dict[str, str]) -> dict[str, str]:
    conditional_exprs = {
        name: conditional(IS_DAILY, daily.get(name, "NULL"), live.get(name, "NULL"))
        for name in live | daily
    }
    return conditional_exprs | dict(live.items() & daily.items())


def _build_timeline(games: DataFrame, timing: _TimingExprs) -> DataFrame:
    """Explode games to one row per round, keeping the game columns.

    A game without rounds yields one row with null round columns.
    """
    exploded_df = project(games, "*", **timing.per_game).selectExpr(
        "* EXCEPT (id)", "id AS game_id", "posexplode_outer(sides) AS (place, played)"
    )
    return project(
        exploded_df,
        "*",
        round="get(numbers, place)",
        id=surrogate_key("game_id", "round"),
        flag_first_round="round = 1",
        flag_last_round="place = last_place",
        white_move="played.white.move",
        white_clock="played.white.clock",
        black_move=f"coalesce(played.black.move, IF(flag_last_round, '{NO_MOVE}', NULL))",
        **timing.per_round,
    )


def build_forward_timeline(games: DataFrame, **per_game: str) -> DataFrame:
    """Return every round of the live games, with timestamps computed forwards from the game start.

    Keeps all game columns and adds the ``per_game`` expressions, which are evaluated once per game.
    """
    timing = _build_live_timing()
    return _build_timeline(
        games.filter(IS_LIVE), timing._replace(per_game=timing.per_game | per_game)
    )


def think_times_expr(side: str) -> str:
    """Return an array expression of a side's move durations, for use with :func:`build_forward_timeline`.

    Elements are null for untimed rounds, unplayed moves and the last round.
    """
    is_eligible = f"place < last_place AND played.white.clock IS NOT NULL AND {was_played(f'played.{side}.move')}"
    return f"transform(sides, (played, place) -> {conditional(is_eligible, _move_duration_expr(side, 'place'))})"


def build_backward_timeline(games: DataFrame) -> DataFrame:
    """Return the timed rounds of daily games, computed backwards from the game end. Other games yield one row each."""
    return _build_timeline(games, _build_daily_timing())


def live_game_moves(games: DataFrame) -> DataFrame:
    """Return one row per timed round of each live game. Untimed rounds still affect the timing of other rounds."""
    return project(build_forward_timeline(games).filter(IS_TIMED), *LIVE_MOVE_COLUMNS)


def daily_game_moves(games: DataFrame) -> DataFrame:
    """Return one row per timed round of each daily game. Untimed rounds are dropped before timing is computed."""
    return project(
        build_backward_timeline(games.filter(IS_DAILY)).filter(IS_TIMED), *MOVE_COLUMNS
    )


def game_moves(daily_moves: DataFrame, live_moves: DataFrame) -> DataFrame:
    """Union daily and live timed rounds. Live rows have a null username; join on ``game_id`` to get the player."""
    return union_by_name([daily_moves, live_moves])


def timed_rounds(games: DataFrame) -> DataFrame:
    """Compute the timed rounds of live and daily games in a single pass, keeping all game columns."""
    timing = _TimingExprs(
        *map(_merge_by_time_class, _build_live_timing(), _build_daily_timing())
    )
    return _build_timeline(games.filter("time_class IS NOT NULL"), timing).filter(
        IS_TIMED
    )


def game_moves_from_games(games: DataFrame) -> DataFrame:
    """Return the same rows as :func:`game_moves` without building the daily and live tables first."""
    columns = {name: name for name in MOVE_COLUMNS} | {
        "username": conditional(IS_DAILY, "username")
    }
    return project(timed_rounds(games), **columns)
