"""Resolve parent-child hierarchies to find each row's top-level ancestor and depth."""

from pyspark.sql import DataFrame

from tablemill.functions.columns import quoted
from tablemill.operators.relational import lookup
from tablemill.workspace import materialize_with_metrics


def resolve_hierarchy(df: DataFrame, key: str, parent_key: str) -> DataFrame:
    """Find the top-level ancestor of each unique ``key`` and return ``(key, status, top_id, depth)``.

    ``status`` is 'rooted' if the path ends at a row with a null parent, 'dangling' if it ends at a row whose
    parent does not exist, and 'loop' if it enters a cycle, in which case ``top_id`` and ``depth`` are null.

    Uses pointer jumping: each pass joins every unresolved path to that of its next ancestor, doubling its length.
    A path of length n takes log2(n) passes. Once a pass resolves no rows, all remaining paths lead to cycles.
    """
    key, parent_key = quoted(key), quoted(parent_key)
    # Each path spans `depth` edges and ends at the existing row `top_id`, whose parent is `next_id`.
    paths_df = df.selectExpr(
        f"{key} AS id",
        f"if({parent_key} IS NULL, 'rooted', NULL) AS status",
        f"{key} AS top_id",
        "0L AS depth",
        f"{parent_key} AS next_id",
    )
    while True:
        paths_df, metrics = materialize_with_metrics(
            _extend_paths(paths_df),
            finished="count_if(finished)",
            open="count_if(status IS NULL)",
        )
        if not metrics["finished"] or not metrics["open"]:
            break
    return paths_df.selectExpr(
        f"id AS {key}",
        "coalesce(status, 'loop') AS status",
        "if(status IS NULL, NULL, top_id) AS top_id",
        "int(if(status IS NULL, NULL, depth)) AS depth",
    )


def _extend_paths(paths_df: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path of its next ancestor."""
    ancestor_paths_df = paths_df.selectExpr(
        "id AS next_id", "struct(status, top_id, depth, next_id) AS onward"
    )
    extended_df = lookup(
        paths_df.filter("status IS NULL"), ancestor_paths_df, "next_id"
    ).selectExpr(
        "id",
        "if(onward IS NULL, 'dangling', onward.status) AS status",
        "coalesce(onward.top_id, top_id) AS top_id",
        "depth + coalesce(onward.depth + 1, 0) AS depth",
        "onward.next_id",
        "onward IS NULL OR onward.status IS NOT NULL AS finished",
    )
    resolved_df = paths_df.filter("status IS NOT NULL")
    return extended_df.union(
        resolved_df.selectExpr("id", "status", "top_id", "depth", "next_id", "false")
    )
