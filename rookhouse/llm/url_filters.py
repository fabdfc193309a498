"""Apply allow and block rules to URLs without joining pages to rules.

Each URL is expanded into candidate keys, one per rule that could match it. A Bloom filter cascade built
over all candidate keys gives an exact membership test against the rules. Pages are therefore evaluated
within their partitions, and frequent hosts cause no skew.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from rookhouse.functions.logic import is_one_of
from rookhouse.functions.text import literal
from rookhouse.llm.arrays import list_array, lengths_to_offsets
from rookhouse.llm.bloom_cascade import MAX_BYTES, build_cascade
from rookhouse.operators.frames import project

VERDICTS = ("allow", "block")
MAX_HOST_LABELS = 127
MAX_PATH_LENGTH = 2048


def _lower_ascii(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def split_urls(pages: DataFrame) -> DataFrame:
    """Return each ``page_id`` with the ``host`` and ``path`` parsed from its URL.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    follows it, up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        f"coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', {group}), '')"
        for group in (1, 2)
    )
    return project(pages, "page_id", host=_lower_ascii(host), path=path)


def _validate_rules(rules: DataFrame) -> DataFrame:
    """Validate each rule and return its ``key`` and shape (number of host ``labels`` and path ``length``)."""
    is_valid = (
        f"host RLIKE '^[^/]+$' AND size(split(host, '[.]')) <= {MAX_HOST_LABELS} AND startswith(path, '/')"
        f" AND length(path) <= {MAX_PATH_LENGTH} AND {is_one_of('verdict', VERDICTS)}"
    )
    error_expr = "raise_error(concat('Not a valid URL rule: ', to_json(struct(host, path, verdict))))"
    validated = project(
        rules,
        "path",
        "verdict",
        name=f"IF({is_valid}, {_lower_ascii('host')}, {error_expr})",
    )
    return project(
        validated,
        key="concat(verdict, name, path)",
        labels="size(split(name, '[.]'))",
        length="length(path)",
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Return the :func:`split_urls` columns, best matching ``rule`` and ``verdict`` for each input row.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains by path prefix. The longest
    rule (host plus path) takes precedence; ties go to the longer host, then to block over allow.
    If no rule matches, ``rule`` is null and the verdict is ``default``. Malformed rules raise an error.
    Duplicate rows and null IDs are preserved; other columns are dropped.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}.")
    rules = _validate_rules(rules)
    # Only generate keys for rule shapes that occur. The host and path limits bound the size of this collect.
    shapes = [
        f"struct({n} AS labels, {m} AS length)"
        for n, m in rules.select("labels", "length").distinct().collect()
    ]
    shape_array = f"CAST(array({', '.join(sorted(shapes))}) AS ARRAY<STRUCT<labels INT, length INT>>)"
    eligible_shapes = f"filter({shape_array}, shape -> shape.length <= length(path))"
    candidate_rules = f"transform({eligible_shapes}, shape -> substring_index(host, '.', -shape.labels) || left(path, shape.length))"
    keys = f"flatten(transform({candidate_rules}, rule -> array({', '.join(f'{literal(v)} || rule' for v in VERDICTS)})))"
    urls = split_urls(pages)
    cascade = build_cascade(rules, project(urls, key=f"explode({keys})"), max_bytes)

    @arrow_udf("array<string>")
    def filter_matching_keys(key_lists: pa.Array) -> pa.Array:
        flat_keys = key_lists.flatten()
        offsets = lengths_to_offsets(key_lists.value_lengths().to_numpy())
        is_match = cascade.contains(flat_keys)
        return list_array(
            flat_keys.filter(is_match), lengths_to_offsets(is_match)[offsets]
        )

    ranked = "transform(listed, key -> struct(length(key) AS length, instr(key, '/') AS host_end, key))"
    with_best_rule = project(
        urls.withColumn("listed", filter_matching_keys(F.expr(keys))),
        "*",
        winner=f"array_max({ranked}).key",
    )
    verdict_length = len(VERDICTS[0])
    verdict = f"coalesce(left(winner, {verdict_length}), {literal(default)})"
    return project(
        with_best_rule,
        *urls.columns,
        rule=f"substr(winner, {verdict_length + 1})",
        verdict=verdict,
    )
