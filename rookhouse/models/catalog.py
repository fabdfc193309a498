"""Catalog of the ten warehouse models and their dependencies."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from rookhouse.models import activity, archives, games, moves, profiles
from rookhouse.session import map_concurrently, stage_as_parquet
from rookhouse.sources.files import Inputs
from rookhouse.sources.store import CommitMetadata, Store


class Model(NamedTuple):
    """A derived table: ``build`` takes the raw tables and models named in ``inputs``, in that order.

    Tables with round-level data are written with ``plain`` set; see :class:`~rookhouse.sources.store.Table`.
    """

    name: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]
    plain: bool = False


def _online_sessions(logins: DataFrame, game_activity: DataFrame) -> DataFrame:
    return activity.online_sessions(activity.online_intervals(logins, game_activity))


RAW_INPUTS = ("raw_games", "raw_player", "raw_archives")

LAYERS = (
    (
        Model("typed_games", ("raw_games",), games.typed_games, plain=True),
        Model("player_snapshot", ("raw_player", "raw_games"), profiles.player_snapshot),
        Model("game_archives", ("raw_archives",), archives.game_archives),
    ),
    (
        Model("daily_game_moves", ("typed_games",), moves.daily_game_moves, plain=True),
        Model("player_current", ("player_snapshot",), profiles.player_current),
        Model("snapshot_logins", ("player_snapshot",), profiles.snapshot_logins),
    ),
    (
        Model("live_game_moves", ("typed_games",), moves.live_game_moves, plain=True),
        Model(
            "game_activity", ("typed_games", "daily_game_moves"), activity.game_activity
        ),
    ),
    (
        Model(
            "game_moves",
            ("daily_game_moves", "live_game_moves"),
            moves.game_moves,
            plain=True,
        ),
        Model(
            "online_sessions", ("snapshot_logins", "game_activity"), _online_sessions
        ),
    ),
)
"""Models in dependency order. Each layer depends only on earlier layers."""

MODELS = tuple(model for layer in LAYERS for model in layer)
_INPUTS_OF = {model.name: model.inputs for model in MODELS}


def get_lineage(name: str) -> set[str]:
    """Return the names of a model and all its upstream models and raw tables."""
    return {name}.union(*map(get_lineage, _INPUTS_OF.get(name, ())))


def build_provenance(name: str, inputs: Inputs) -> CommitMetadata:
    """Build commit metadata recording the current state of the model's upstream raw tables."""
    return {
        "built_from": {
            table: inputs.stamp(table)
            for table in RAW_INPUTS
            if table in get_lineage(name)
        }
    }


def is_current(name: str, inputs: Inputs, store: Store) -> bool:
    """Return whether the stored model is up to date with its upstream raw tables."""
    return build_provenance(name, inputs).items() <= store.model(name).notes().items()


def read_raw_input(inputs: Inputs, model: Model, name: str) -> DataFrame:
    """Read a raw input table for a model. Only the input to ``typed_games`` is parsed on read."""
    return inputs.documents(name) if model.name == "typed_games" else inputs.table(name)


def derive_models(inputs: Inputs) -> dict[str, DataFrame]:
    """Build all ten models without publishing them. The first layer is staged so payloads are parsed only once."""

    def stage_model(model: Model) -> tuple[str, DataFrame]:
        return model.name, stage_as_parquet(
            model.build(*(read_raw_input(inputs, model, name) for name in model.inputs))
        )

    tables = dict(map_concurrently(inputs.spark, stage_model, LAYERS[0]))
    for model in MODELS[len(tables) :]:
        tables[model.name] = model.build(*(tables[name] for name in model.inputs))
    return tables
