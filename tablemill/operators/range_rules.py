"""A binned range join that finds the first matching rule for each row in a large rule set.

Each measure is binned using a sample of the rule bounds as edges. The grid of all bins starts as one cell, and cells
with too many rules are split level by level. Within a cell, rules after the first one that fully covers it can never
be the first match and are pruned, which limits the fan-out of wide rules. Each row then joins to its leaf cell and is
tested against only that cell's rules. The input is read once, and is not shuffled if the cell index can be broadcast.
"""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import column
from tablemill.operators.relational import lookup, union_all, with_columns_once
from tablemill.sources.tables import from_rows
from tablemill.workspace import materialize, materialize_with_metrics

MAX_RULES_PER_CELL = 32
BIN_BITS = 12

# Splitting a cell produces about 2 ** _FAN_OUT_BITS child cells.
_FAN_OUT_BITS = 4


def contains(get_bound: Callable[[str], Column], measures: Sequence[str]) -> Column:
    """Build a predicate that checks a row is within all ranges of a rule. ``get_bound`` looks up a bound by name."""
    in_range = F.lit(True)
    for name in measures:
        low = get_bound(f"min_{name}")
        high = get_bound(f"below_{name}")
        in_range &= (low.isNull() | (column(name) >= low)) & (
            high.isNull() | (column(name) < high)
        )
    return in_range


def with_first_matching_rule(
    df: DataFrame, rules_df: DataFrame, measures: Sequence[str], output_col: str
) -> DataFrame:
    """Add a struct column holding the matching rule with the lowest ``rule_no``, or null if no rule matches."""
    rules_df = materialize(
        rules_df.select("rule_no", *map(column, rules_df.drop("rule_no").columns))
    )
    bin_edges = [_bin_edges(rules_df, measure_name) for measure_name in measures]
    index_df, shifts, entry_count = _build_cell_index(
        _bin_rules(rules_df, measures, bin_edges), len(measures)
    )

    values = map(column, measures)
    bins = [
        value.isNotNull().cast("int") + _count_matching_edges(edges, operator.le, value)
        for value, edges in zip(values, bin_edges)
    ]
    bin_ids = [F.col("_bins")[axis] for axis in range(len(bins))]
    cell_keys = [
        _cell(shift, [F.shiftright(bin_id, shift) for bin_id in bin_ids])
        for shift in shifts
    ]
    keyed_df = with_columns_once(df, _bins=F.array(*bins)).withColumn(
        "_cell", F.explode(F.array(*cell_keys))
    )
    matching_rules = F.filter("_rules", lambda rule: contains(rule.getField, measures))
    joined_df = lookup(keyed_df, index_df, "_cell", "inner", entry_count)
    return joined_df.withColumn(output_col, F.get(matching_rules, 0)).drop(
        "_bins", "_cell", "_rules"
    )


def _bin_edges(rules_df: DataFrame, measure: str) -> Column:
    """Sample distinct rule bounds into a constant, ascending array of bin edges.

    Bin 0 holds nulls, and bin i + 1 holds values with i edges at or below them.
    """
    bounds_df = rules_df.select(
        F.explode(F.array(column(f"min_{measure}"), column(f"below_{measure}"))).alias(
            "edge"
        )
    )
    sampled_df = (
        bounds_df.filter("edge IS NOT NULL")
        .distinct()
        .orderBy(F.xxhash64("edge"))
        .limit((1 << BIN_BITS) - 2)
    )
    edges_json = sampled_df.selectExpr(
        "to_json(sort_array(collect_list(edge)))"
    ).first()[0]
    return F.from_json(F.lit(edges_json), f"array<{bounds_df.dtypes[0][1]}>")


def _count_matching_edges(
    edges: Column, compare: Callable[[Column, Column], Column], value: Column
) -> Column:
    """Count the edges that satisfy ``compare(edge, value)`` using binary search. ``edges`` must be ascending."""
    steps = F.lit([1 << bit for bit in reversed(range(BIN_BITS))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            compare(F.get(edges, acc + step - 1), value), acc + step
        ).otherwise(acc),
    )


def _cell(shift: int, coordinates: Sequence[Column]) -> Column:
    return F.array(F.lit(shift), *coordinates)


def _bin_rules(
    rules_df: DataFrame, measures: Sequence[str], bin_edges: Sequence[Column]
) -> DataFrame:
    """Compute the bins that each ``rule`` overlaps and fully covers on each axis, and assign it to the root cell.

    A null catch-all rule sorts last and covers every bin, so that every row has a cell to join to.
    """
    df = union_all(
        [
            rules_df.select(F.struct("*").alias("rule")),
            from_rows(rules_df.sparkSession, [(1,)], "last int"),
        ]
    )
    exprs = {"priority": F.struct("last", "rule.rule_no")}
    for axis, (name, edges) in enumerate(zip(measures, bin_edges)):
        low = F.col("rule")[f"min_{name}"]
        high = F.col("rule")[f"below_{name}"]
        unbounded_low = F.when(low.isNull(), high.isNotNull().cast("int"))
        unbounded_high = F.when(high.isNull(), 1 << BIN_BITS)
        exprs[f"touch_from_{axis}"] = unbounded_low.otherwise(
            1 + _count_matching_edges(edges, operator.le, low)
        )
        exprs[f"touch_to_{axis}"] = unbounded_high.otherwise(
            1 + _count_matching_edges(edges, operator.lt, high)
        )
        exprs[f"fill_from_{axis}"] = unbounded_low.otherwise(
            2 + _count_matching_edges(edges, operator.lt, low)
        )
        exprs[f"fill_to_{axis}"] = unbounded_high.otherwise(
            _count_matching_edges(edges, operator.le, high)
        )
        exprs[f"place_{axis}"] = F.lit(0)
    return materialize(df.withColumns(exprs).drop("last"))


def _build_cell_index(
    pending_df: DataFrame, num_axes: int
) -> tuple[DataFrame, list[int], int]:
    """Return each leaf ``_cell`` with its sorted ``_rules``, the bit shift of each level, and the total entry count.

    At each level, a cell's coordinate on an axis (``place_<axis>``) spans the bins whose IDs right-shift to it.
    """
    step = max(1, _FAN_OUT_BITS // max(num_axes, 1))
    shift = BIN_BITS
    shifts = []
    leaf_dfs = []
    entry_count = 0
    while True:
        parent_shift, shift = shift, max(0, shift - step)
        covers_cell = F.lit(True)
        for axis in range(num_axes):
            first = f"shiftright(greatest(touch_from_{axis}, shiftleft(place_{axis}, {parent_shift})), {shift})"
            last = f"shiftright(least(touch_to_{axis}, shiftleft(place_{axis} + 1, {parent_shift}) - 1), {shift})"
            coordinates = F.expr(
                f"explode(if({first} <= {last}, sequence({first}, {last}), NULL))"
            )
            pending_df = pending_df.withColumn(f"place_{axis}", coordinates)
            covers_cell &= F.expr(
                f"fill_from_{axis} <= shiftleft(place_{axis}, {shift})"
            )
            covers_cell &= F.expr(
                f"fill_to_{axis} >= shiftleft(place_{axis} + 1, {shift}) - 1"
            )
        keyed_df = pending_df.withColumn(
            "_cell", _cell(shift, [F.col(f"place_{axis}") for axis in range(num_axes)])
        )
        covering_df = (
            keyed_df.filter(covers_cell)
            .groupBy("_cell")
            .agg(F.min("priority").alias("cover"))
        )
        pruned_df = (
            lookup(keyed_df, covering_df, "_cell", "inner")
            .filter("priority <= cover")
            .drop("cover")
        )
        splits_df = pruned_df.groupBy("_cell").agg(
            ((F.count("*") > MAX_RULES_PER_CELL) & F.lit(shift > 0)).alias("divided")
        )
        level_df, metrics = materialize_with_metrics(
            lookup(pruned_df, splits_df, "_cell", "inner"),
            settled="count_if(NOT divided)",
            divided="count_if(divided)",
        )
        leaf_dfs.append(level_df.filter("NOT divided"))
        pending_df = level_df.filter("divided").drop("divided")
        entry_count = entry_count + metrics["settled"]
        shifts.append(shift)
        if not metrics["divided"]:
            sorted_rules = F.sort_array(F.collect_list("rule")).alias("_rules")
            return (
                union_all(leaf_dfs).groupBy("_cell").agg(sorted_rules),
                shifts,
                entry_count,
            )
