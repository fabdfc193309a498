"""Resample a corpus to per-source word count targets using entropy balancing.

Among the sampling rates that meet every group's target, entropy balancing picks those closest to the
original distribution (Hainmueller, "Entropy Balancing for Causal Effects"). The rates are exponentially
tilted: a document's rate is exp(the sum of its groups' multipliers), capped at the maximum copy count.
The multipliers are found by minimising the convex dual with Newton's method, and the rates are then
rounded to integer copy counts. Groups stay in DataFrames throughout, so their cardinality is not limited.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame

from rookhouse.functions.text import identifier
from rookhouse.llm.columns import unique_column_name
from rookhouse.llm.selection import repeat_rows, row_hash
from rookhouse.operators.frames import project, summarize
from rookhouse.operators.iteration import materialize_iteration
from rookhouse.operators.joins import broadcast_if_small, lookup
from rookhouse.operators.ordered import with_running_totals
from rookhouse.session import stage_as_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HAS_WORDS = f"text RLIKE r'{WORD_PATTERN}'"
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 500
_NUM_SLICES = 64


class CorpusMixer:
    """Plans and applies resampling over the given grouping columns, computing word counts only once.

    Null texts have size 0, and null is a valid group. Duplicate rows are counted separately.
    """

    def __init__(
        self, documents: DataFrame, columns: Sequence[str] = ("source",), seed: int = 0
    ):
        self._documents = documents
        self._hashed = row_hash("text", *columns)
        self._draw = f"(shiftrightunsigned(xxhash64(CAST(doc_id AS BIGINT), {seed}), 12) + 0.5D) / {2**52}"
        self._margins = {column: f"group_{i}" for i, column in enumerate(columns)}
        self._sizes = stage_as_parquet(
            project(
                documents,
                *(
                    f"{identifier(column)} AS {group_key}"
                    for column, group_key in self._margins.items()
                ),
                doc_id="CAST(doc_id AS BIGINT)",
                row_hash=self._hashed,
                size=f"CAST(coalesce(regexp_count(text, r'{WORD_PATTERN}'), 0) AS BIGINT)",
            )
        )
        self._cells = stage_as_parquet(
            summarize(self._sizes, list(self._margins.values()), size="sum(size)")
        )

    def group_sizes(self, column: str) -> DataFrame:
        """Return each distinct value of ``column`` as ``group``, with its total word count as ``size``."""
        return summarize(
            project(self._cells, "size", group=self._margins[column]),
            ["group"],
            size="sum(size)",
        )

    def plan(self, targets: Mapping[str, DataFrame], max_copies: int) -> DataFrame:
        """Return ``doc_id``, ``row_hash``, ``groups`` (a struct), ``size``, ``rate`` and ``copies`` per input row.

        ``targets`` maps each column to a DataFrame of ``group`` and ``target`` word count. Unlisted groups
        are unconstrained. Raises ``ValueError`` if the targets can't all be met within ``max_copies``.

        ``copies`` is the rate rounded down or up, and 0 for a document without words. Each group of the
        first column ends within half a document of its target. Rounding is determined by the document
        ids and the seed, so results are reproducible regardless of partitioning.
        """
        group_keys = list(self._margins.values())
        rates = _solve_sampling_rates(
            self._cells,
            {self._margins[name]: df for name, df in targets.items()},
            max_copies,
        )
        rounded = _round_to_copy_counts(
            lookup(self._sizes, rates, group_keys), group_keys[0], self._draw
        )
        group_fields = ", ".join(
            f"{group_key} AS {identifier(column)}"
            for column, group_key in self._margins.items()
        )
        return project(
            rounded,
            "doc_id",
            "row_hash",
            f"struct({group_fields}) AS groups",
            "size",
            "rate",
            "copies",
        )

    def documents(self, plan: DataFrame) -> DataFrame:
        """Return the corpus with each row repeated according to ``plan``, preserving all columns regardless of name.

        Within a combination of groups, the documents with the lowest random draws are rounded up. Copy counts
        can therefore be derived from one threshold rule per combination, which avoids joining the texts to the
        plan. Only rows that tie at the threshold, or where the plan differs from the rule, need a per-row lookup.
        """
        cell_col, rule_col, predicted_col = (
            unique_column_name(self._documents, name)
            for name in ("_cell", "_rule", "_foreseen")
        )
        plan = stage_as_parquet(
            project(plan, "* EXCEPT (groups)", **{cell_col: "xxhash64(groups)"})
        )
        rule_expr = f"struct(floor(max(rate)) AS whole, max(IF(copies > floor(rate), {self._draw}, 0)) AS last_draw)"
        rules, metrics = materialize_iteration(
            summarize(plan, [cell_col], **{rule_col: rule_expr}), count="count(*)"
        )

        def with_predicted_copies(df: DataFrame, has_words: str) -> DataFrame:
            joined = lookup(df, broadcast_if_small(rules, metrics["count"]), [cell_col])
            copies_expr = f"IF({has_words}, {rule_col}.whole + IF({self._draw} <= {rule_col}.last_draw, 1, 0), 0)"
            return project(joined, "*", **{predicted_col: copies_expr}).drop(
                cell_col, rule_col
            )

        groups_expr = f"struct({', '.join(map(identifier, self._margins))})"
        documents = with_predicted_copies(
            project(self._documents, "*", **{cell_col: f"xxhash64({groups_expr})"}),
            _HAS_WORDS,
        )
        return repeat_rows(
            documents,
            with_predicted_copies(plan, "size > 0"),
            self._hashed,
            predicted_col,
        )


def with_cyclic_weights(groups: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a ``weight`` column by assigning ``weights`` round-robin in ascending ``group`` order, nulls last."""
    keyed = project(groups, "*", _all="0", _unnamed="group IS NULL")
    ranked = with_running_totals(
        keyed, ["_all"], ["_unnamed", "group"], "0", {"_rank": "1"}
    )
    weight_literals = ", ".join(f"{weight}D" for weight in weights)
    return project(
        ranked,
        *groups.columns,
        weight=f"array({weight_literals})[(_rank - 1) % {len(weights)}]",
    )


def with_capped_targets(groups: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add a ``target`` column that allocates ``budget`` times the total ``size`` in proportion to ``weight``.

    Each target is capped at ``max_copies`` times the group's size. The excess is redistributed by weight
    to the other groups (water-filling), and is dropped only when every group with a nonzero weight is capped.
    """
    groups, metrics = materialize_iteration(groups, size="coalesce(sum(size), 0)")
    words_per_weight, previous_capped_count = 0.0, -1
    while True:
        is_capped = f"{max_copies} * size <= weight * {words_per_weight}D"
        capped_count, capped_size, uncapped_weight = project(
            groups,
            f"count_if({is_capped})",
            f"sum(IF({is_capped}, size, 0))",
            f"sum(IF({is_capped}, 0D, weight))",
        ).first()
        if capped_count == previous_capped_count or not uncapped_weight:
            return project(
                groups,
                "*",
                target=f"least({max_copies}D * size, weight * {words_per_weight}D)",
            )
        next_words_per_weight = (
            budget * metrics["size"] - max_copies * capped_size
        ) / uncapped_weight
        words_per_weight = max(words_per_weight, next_words_per_weight)
        previous_capped_count = capped_count


def _solve_sampling_rates(
    cells: DataFrame, targets: Mapping[str, DataFrame], max_copies: int
) -> DataFrame:
    """Solve for the ``rate`` of each cell (combination of groups) with Newton steps on one column at a time.

    The dual's gradient is the sampled word count minus the target. Within a column its Hessian is diagonal,
    given by the words sampled from uncapped cells. To avoid overshooting, the Newton step d is damped to
    log(1 + d), and capped cells are included in the Hessian when a multiplier decreases.
    """
    rate_expr = f"least({max_copies}D, exp(tilt))"
    state = project(cells, "*", tilt="0D")
    converged_steps = 0
    for group_key, group_targets in islice(cycle(targets.items()), _MAX_ITERATIONS):
        sums = {
            "taken": f"sum(size * {rate_expr})",
            "free": f"sum(IF({rate_expr} < {max_copies}, size * {rate_expr}, 0))",
        }
        steps = project(
            lookup(
                summarize(state, [group_key], **sums),
                project(group_targets, "target", **{group_key: "group"}),
                [group_key],
            ),
            group_key,
            gradient="coalesce(taken - target, 0)",
            newton="coalesce(try_divide(-gradient, IF(gradient < 0, free, taken)), 0)",
            step="coalesce(log1p(newton), DOUBLE('-inf'))",
            error="abs(gradient) / greatest(target, 1)",
        )
        next_state = project(
            lookup(state, steps, [group_key]),
            *cells.columns,
            "step",
            "error",
            tilt="tilt + step",
        )
        next_state, metrics = materialize_iteration(
            next_state,
            error="coalesce(max(error), 0)",
            stuck=f"any(step = 0 AND error > {_TOLERANCE})",
        )
        state = next_state.drop("step", "error")
        converged_steps = 0 if metrics["error"] > _TOLERANCE else converged_steps + 1
        if converged_steps == len(targets):
            return project(
                state, "* EXCEPT (size, tilt)", rate=f"round({rate_expr}, 12)"
            )
        if metrics["stuck"]:
            break
    raise ValueError(
        f"The targets can't all be met with at most {max_copies} copies of a document."
    )


def _round_to_copy_counts(
    document_rates: DataFrame, group_key: str, random_expr: str
) -> DataFrame:
    """Round rates down, then round up in random order (Pareto sampling) to cover each group's word shortfall."""
    prioritized = project(
        document_rates,
        "*",
        _group=f"struct({group_key})",
        _row="monotonically_increasing_id()",
        _part="rate - floor(rate)",
        _draw=random_expr,
        _turn="_draw * (1 - _part) / (_draw * (1 - _part) + (1 - _draw) * _part)",
    )
    amounts = {"_reach": "size", "_missing": "CAST(size * _part AS DECIMAL(28,9))"}
    sort_keys = ["_turn", "_draw", "row_hash", "_row"]
    totals = with_running_totals(
        prioritized,
        ["_group"],
        sort_keys,
        f"floor({_NUM_SLICES} * IF(_turn = 1, 1 + _draw, _turn))",
        amounts,
    )
    extra_copy = "IF(_part > 0 AND 2 * _reach - size < 2 * _missing_in_all, 1, 0)"
    return project(
        totals,
        *document_rates.columns,
        copies=f"CAST(IF(size = 0, 0, floor(rate) + {extra_copy}) AS INT)",
    )
