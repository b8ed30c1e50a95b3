"""Incremental linear regression over a stream of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tablemill.operators.regression.design import Design, is_complete
from tablemill.operators.regression.model import solve_groups
from tablemill.operators.regression.moments import moment_aggregates
from tablemill.plans.colleges.models import LABEL, NUMERIC_FEATURES
from tablemill.sources.batches import SnapshotTable
from tablemill.sources.replay import DEFAULT_BATCHES, replay_as_stream
from tablemill.streaming.running import run_available_now, build_foreach_batch_writer
from tablemill.workspace import new_shared_path


class IncrementalRegression:
    """Maintains a least-squares fit over all rows seen so far. The state is one row of means and covariances."""

    def __init__(
        self, spark: SparkSession, features: Sequence[str], label: str, folder: str
    ):
        self._design = Design(features, {})
        self._columns = [*features, label]
        self._folder = folder
        self.model = SnapshotTable(
            spark,
            f"{folder}/model",
            "term string, coefficient double, std_error double, n bigint, r2 double",
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream containing the numeric feature columns and the label."""
        moments_df = stream_df.filter(is_complete(stream_df, self._columns)).agg(
            *moment_aggregates(self._columns)
        )
        return build_foreach_batch_writer(
            moments_df, self._folder, self._refit, "complete"
        )

    def _refit(self, moments_df: DataFrame, batch_id: int) -> None:
        self.model.write(batch_id, solve_groups(moments_df, self._design))


def ols_fit_stream(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream the colleges table, refitting and saving a graduation rate model after every micro-batch."""
    output_dir = output_dir or new_shared_path(spark, "model-stream")
    regression = IncrementalRegression(spark, NUMERIC_FEATURES, LABEL, output_dir)
    run_available_now(
        regression.writer(
            replay_as_stream(spark, data_dir, "colleges", output_dir, batches)
        )
    )
    return regression.model.read().drop("r2")
