"""Detect and resolve duplicate names. Comparisons ignore case and trailing spaces."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablemill.functions.columns import column
from tablemill.functions.text import normalize_name
from tablemill.operators.maintenance import update_where
from tablemill.operators.ordering import first_per_key, number_rows
from tablemill.operators.relational import union_all
from tablemill.operators.skew import KeySet, find_hot_keys, key_hash
from tablemill.workspace import materialize, materialize_with_metrics

MAX_COLLISION_GROUP_ROWS = 100_000
# Once a pass renames at most this fraction of the rows in large collision groups, later passes skip unaffected rows.
INCREMENTAL_RENAME_THRESHOLD = 0.25

_RESOLVED_SCHEMA = pa.schema(
    {"id": pa.int64(), "name": pa.string(), "renames": pa.int32()}
)
_ROWS_PER_BATCH = 10_000


def find_duplicate_names(
    rows: DataFrame, names: Sequence[str], count: str, min_count: int = 2
) -> DataFrame:
    """Count combinations of ``names`` found in at least ``min_count`` rows, reporting the spelling that sorts first."""
    group_keys = [
        normalize_name(name).alias(f"_group_{position}")
        for position, name in enumerate(names)
    ]
    canonical_names = [F.min(column(name)).alias(name) for name in names]
    counts_df = rows.groupBy(*group_keys).agg(
        *canonical_names, F.count("*").alias(count)
    )
    return counts_df.where(column(count) >= min_count).select(
        *map(column, [*names, count])
    )


def suffix_duplicates(rows: DataFrame, name: str, order: str) -> DataFrame:
    """Leave the first occurrence of each name unchanged and rename later ones to ``name2``, ``name3`` and so on.

    ``order`` must be a unique integer column. Null names stay null. Suffixing may introduce new collisions.
    """
    numbered_df = number_rows(
        rows.withColumn("_name", normalize_name(name)), ["_name"], order, "_number"
    )
    renamed_df = update_where(
        numbered_df, F.col("_number") > 1, {name: F.concat(column(name), "_number")}
    )
    return renamed_df.drop("_name", "_number")


def suffix_until_unique(
    rows: DataFrame,
    name: str,
    order: str,
    max_group_rows: int = MAX_COLLISION_GROUP_ROWS,
) -> DataFrame:
    """Repeat ``suffix_duplicates`` until all names are unique, and return ``(order, name, renames)``.

    Renaming only appends digits, so names can collide only within a collision group: names that share a stem
    after trailing digits and spaces are removed. The first pass uses window functions and resolves most groups.
    Groups of up to ``max_group_rows`` rows that still have collisions run their remaining passes within one task.
    Larger groups are resolved with one distributed Spark job per pass.
    """
    names_df = rows.select(
        column(order).cast("bigint").alias("id"),
        column(name).alias("name"),
        F.lit(0).alias("renames"),
    )
    result_dfs = [names_df.where("name IS NULL")]
    stemmed_df = names_df.where("name IS NOT NULL").selectExpr(
        "*", "trim(TRAILING ' 0123456789' FROM lower(name)) AS stem"
    )
    if hot_keys := find_hot_keys(stemmed_df, ["stem"], max_group_rows):
        hot_df, stemmed_df = hot_keys.split(stemmed_df, ["stem"])
        result_dfs.append(_resolve_collisions_iteratively(hot_df.drop("stem")))
    first_pass_df = _first_pass(stemmed_df)
    result_dfs.append(
        first_pass_df.where("NOT colliding").select(*_RESOLVED_SCHEMA.names)
    )
    colliding_df = first_pass_df.where("colliding").sortWithinPartitions("stem", "id")
    colliding_df = colliding_df.selectExpr(
        "stem",
        *_RESOLVED_SCHEMA.names,
        "substring(lower(name), length(stem) + 1) AS ending",
    )
    result_dfs.append(
        colliding_df.mapInArrow(
            _resolve_collision_groups, from_arrow_schema(_RESOLVED_SCHEMA)
        )
    )
    return union_all(result_dfs).toDF(order, name, "renames")


def _first_pass(stemmed_df: DataFrame) -> DataFrame:
    """Suffix duplicates once and flag the groups that are still ``colliding``, using a single shuffle."""
    partition_clause = "PARTITION BY stem, lower(rtrim(name))"
    return (
        stemmed_df.repartition("stem")
        .selectExpr(
            "*", f"row_number() OVER ({partition_clause} ORDER BY id) AS number"
        )
        .selectExpr(
            "stem",
            "id",
            "if(number > 1, name || number, name) AS name",
            "int(number > 1) AS renames",
        )
        .selectExpr("*", f"count(*) OVER ({partition_clause}) AS holders")
        .selectExpr("*", "max(holders) OVER (PARTITION BY stem) > 1 AS colliding")
    )


def _resolve_collision_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*(values.to_pylist() for values in batch.columns))
    )
    resolved_rows = (
        row
        for _, group_rows in groupby(rows, itemgetter(0))
        for row in _repair_family(group_rows)
    )
    while chunk := list(islice(resolved_rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=_RESOLVED_SCHEMA)


def _repair_family(group_rows: Iterable[tuple]) -> Iterator[tuple]:
    _, ids, names, rename_counts, original_suffixes = map(list, zip(*group_rows))
    added_suffixes = [""] * len(ids)
    owner_by_suffix = {}
    pending = range(len(ids))
    while pending:
        candidates_by_suffix = defaultdict(list)
        for row_index in pending:
            candidates_by_suffix[
                (original_suffixes[row_index] + added_suffixes[row_index]).rstrip(" ")
            ].append(row_index)
        pending = []
        for suffix, candidates in candidates_by_suffix.items():
            owner_by_suffix[suffix], *duplicates = sorted(
                [*candidates, owner_by_suffix[suffix]]
                if suffix in owner_by_suffix
                else candidates
            )
            for number, row_index in enumerate(duplicates, start=2):
                added_suffixes[row_index] += str(number)
                rename_counts[row_index] += 1
            pending += duplicates
    return zip(ids, map(str.__add__, names, added_suffixes), rename_counts)


def _resolve_collisions_iteratively(names: DataFrame) -> DataFrame:
    """Run full passes until few rows are renamed, then process only renamed rows and the rows they collide with."""
    all_names_df, metrics = _rename_once(names)
    while metrics["renamed"] > INCREMENTAL_RENAME_THRESHOLD * metrics["rows"]:
        all_names_df, metrics = _rename_once(all_names_df)
    affected_df = all_names_df.where("renamed")
    while metrics["renamed"]:
        renamed_keys = KeySet(
            affected_df.where("renamed")
            .select(key_hash([normalize_name("name")]))
            .distinct(),
            metrics["renamed"],
        )
        matched_df, _ = renamed_keys.split(all_names_df, [normalize_name("name")])
        affected_df, metrics = _rename_once(
            materialize(_latest(affected_df, matched_df))
        )
    return _latest(all_names_df, affected_df).drop("renamed")


def _rename_once(names: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    suffixed_df = suffix_duplicates(
        names.selectExpr("id", "name", "renames", "name AS before"), "name", "id"
    )
    flagged_df = suffixed_df.selectExpr(
        "id",
        "name",
        "renames + int(name != before) AS renames",
        "name != before AS renamed",
    )
    return materialize_with_metrics(
        flagged_df, rows="count(*)", renamed="count_if(renamed)"
    )


def _latest(*version_dfs: DataFrame) -> DataFrame:
    return first_per_key(union_all(version_dfs), ["id"], -F.col("renames"))
