"""Replay a stored table through a streaming job, to backfill its output or test the job."""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from bibliomill.session import run_concurrently
from bibliomill.sources import files
from bibliomill.sources.scratch import new_scratch_folder


def replay(
    df: DataFrame,
    order_by: str,
    job: Callable[..., StreamingQuery],
    output: str,
    num_batches: int = 3,
) -> None:
    """Split ``df`` into consecutive ranges of the ``order_by`` column and feed each to a streaming job as one batch.

    ``job`` takes the session and the landing, output and checkpoint paths. It is restarted for every batch and
    resumes from its checkpoint.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_folder(spark, "replay")
    quantiles = [batch_id / num_batches for batch_id in range(1, num_batches + 1)]
    boundaries = sorted(
        set(df.agg(percentile_approx(order_by, quantiles)).first()[0] or [])
    )[:-1]
    writes = {}
    for batch_id, (lower_bound, upper_bound) in enumerate(
        pairwise([None, *boundaries, None])
    ):
        batch_df = df if lower_bound is None else df.filter(col(order_by) > lower_bound)
        batch_df = (
            batch_df
            if upper_bound is None
            else batch_df.filter(col(order_by) <= upper_bound)
        )
        writes[str(batch_id)] = partial(
            batch_df.write.parquet, f"{scratch_dir}/waiting/{batch_id}"
        )
    run_concurrently(spark, writes)

    files.make_folder(spark, f"{scratch_dir}/landing")
    for batch_id in writes:
        files.move(
            spark,
            f"{scratch_dir}/waiting/{batch_id}",
            f"{scratch_dir}/landing/{batch_id}",
        )
        job(
            spark, f"{scratch_dir}/landing", output, f"{scratch_dir}/checkpoint"
        ).awaitTermination()
