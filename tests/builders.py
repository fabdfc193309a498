"""Builders for small test inputs. All players, games and failures in the tests are synthetic."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rookhouse.sources.schemas import TABLES

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}


def utc_time(time_of_day: str, day: str = "2024-03-01") -> datetime:
    """Return a naive datetime representing a UTC time."""
    return datetime.fromisoformat(f"{day}T{time_of_day}")


def to_epoch_seconds(dt: datetime) -> int | float:
    seconds = dt.replace(tzinfo=timezone.utc).timestamp()
    return int(seconds) if seconds.is_integer() else seconds


def make_arrow_table(schema: str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a DDL string or the name of an input table."""
    ddl = TABLES[schema].schema if schema in TABLES else schema
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[sql_type])
            for name, sql_type in map(str.split, ddl.split(","))
        ]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows),
        TABLES[schema].schema if schema in TABLES else schema,
    )


def write_input_tables(folder: Path, **tables: Iterable[tuple | Mapping]) -> str:
    """Append one Parquet file to each named table in ``folder``; later files get later modification times."""
    for name, rows in tables.items():
        table_folder = Path(folder) / f"{name}.parquet"
        table_folder.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_folder.iterdir()))
        part_path = table_folder / f"part-{part_number:03d}.parquet"
        pq.write_table(make_arrow_table(name, rows), part_path)
        os.utime(part_path, (1_700_000_000 + part_number, 1_700_000_000 + part_number))
    return str(folder)


def make_rounds(*clocks: tuple) -> dict:
    """Build rounds numbered from 1 from (white, black) clock tuples. A single clock means black did not move."""
    return {
        str(number): {
            side: {"move": f"{side[0]}{number}", "clock": clock}
            for side, clock in zip(("white", "black"), round_clocks)
        }
        for number, round_clocks in enumerate(clocks, 1)
    }


def game(
    url: str,
    end: datetime | None,
    white: str = "ann",
    black: str = "bob",
    result: str = "1-0",
    began: str | None = None,
    moves: dict | None = None,
    elos: tuple = ("1500", "1480"),
    **fields: object,
) -> dict:
    """Build a game document."""
    headers = {
        "White": white,
        "Black": black,
        "WhiteElo": elos[0],
        "BlackElo": elos[1],
        "StartTime": began,
    }
    return {
        "url": url,
        "uuid": f"uuid-{url}",
        "end_time": to_epoch_seconds(end) if end else None,
        "time_class": "blitz",
        "time_control": "180+2",
        "parsed_pgn": {"result": result, "headers": headers, "moves": moves},
        **fields,
    }


def make_raw_game_row(
    username: str, document: dict, ingested_at: datetime | None = None
) -> dict:
    """Build a row for the raw games table."""
    end_time = document.get("end_time")
    end_time_utc = (
        datetime.fromtimestamp(end_time, timezone.utc)
        if isinstance(end_time, (int, float))
        else None
    )
    return {
        "username": username,
        "game_url": document["url"],
        "end_time_utc": end_time_utc,
        "ingested_at_utc": ingested_at or end_time_utc or utc_time("00:00:00"),
        "payload": json.dumps(document),
    }


def make_poll_row(
    username: str,
    ingested_at: datetime,
    body: object,
    log_name: str = "player",
    error: str | None = None,
) -> dict:
    """Build a snapshot log row. A string ``body`` is used as the payload without JSON encoding."""
    payload = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "method": f"get_{log_name}",
        "username": username,
        "ingested_at_utc": ingested_at,
        "payload": payload,
        "error": error,
    }


def make_game_response(
    seq: int, username: str, fetched_at: datetime, *games: dict
) -> dict:
    """Build a landed ``get_games`` response containing the given games."""
    body = json.dumps({"months": {"2024/03": {"games": list(games)}}})
    return {
        "seq": seq,
        "method": "get_games",
        "username": username,
        "fetched_at": fetched_at,
        "body": body,
    }
