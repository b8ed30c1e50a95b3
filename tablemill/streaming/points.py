"""Streaming classification of points from coordinate files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablemill.plans.points.classify import (
    DEFAULT_INTERCEPT,
    DEFAULT_SLOPE,
    label_by_side,
    side_totals,
)
from tablemill.plans.points.parsing import parse_coordinate_files
from tablemill.sources.batches import AppendTable, SnapshotTable
from tablemill.sources.delimited import accepted
from tablemill.sources.replay import DEFAULT_BATCHES, replay_as_stream
from tablemill.streaming.running import run_available_now, build_foreach_batch_writer
from tablemill.workspace import new_shared_path


class SideLabeller:
    """Labels points by their side of a line and maintains the point count and x range for each side."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        slope: float = DEFAULT_SLOPE,
        intercept: float = DEFAULT_INTERCEPT,
    ):
        self._folder = folder
        self._line = (slope, intercept)
        self.points = AppendTable(
            spark,
            f"{folder}/labelled_points",
            "file_id bigint, line_no int, x double, y double, side int, labelled_line string",
        )
        self.totals = SnapshotTable(
            spark,
            f"{folder}/side_totals",
            "side int, point_count bigint, min_x double, max_x double",
        )

    def writer(self, files_df: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of coordinate files with the ``input_files`` schema."""
        return build_foreach_batch_writer(files_df, self._folder, self.add)

    def add(self, files_df: DataFrame, batch_id: int) -> None:
        """Append the micro-batch's labelled points and merge their totals with the previous snapshot."""
        self.points.write(
            batch_id,
            label_by_side(accepted(parse_coordinate_files(files_df)), *self._line),
        )
        partial_totals_df = self.totals.read(before=batch_id).union(
            side_totals(self.points.read_batch(batch_id))
        )
        agg_exprs = [
            "sum(point_count) AS point_count",
            "min(min_x) AS min_x",
            "max(max_x) AS max_x",
        ]
        self.totals.write(
            batch_id, partial_totals_df.groupBy("side").agg(*map(F.expr, agg_exprs))
        )


def line_side_stream(
    spark: SparkSession,
    data_dir: str,
    slope: float = DEFAULT_SLOPE,
    intercept: float = DEFAULT_INTERCEPT,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream the coordinate files, label their points, and return the point count and x range for each side."""
    output_dir = output_dir or new_shared_path(spark, "side-stream")
    labeller = SideLabeller(spark, output_dir, slope, intercept)
    run_available_now(
        labeller.writer(
            replay_as_stream(
                spark,
                data_dir,
                "input_files",
                output_dir,
                batches,
                "kind = 'unlabelled'",
            )
        )
    )
    return labeller.totals.read()
