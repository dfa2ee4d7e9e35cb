"""Run pipeline stages in sequence, checkpointing each output so a failed run can be resumed."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from basketry import files
from basketry.scale.scratch import make_unique_path, scratch_scope
from basketry.sources.tables import get_table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Written to each stage's output directory to record the fingerprint of its input files.
_LINEAGE_FILE = "_made_from"


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run the named stages on the ``documents`` table and return the last stage's output.

    Each output is written as Parquet under ``output_dir`` (by default, a new path in the shared
    directory) and read back by the next stage. It is written to a staging path first, and renamed
    to the stage's name only once complete.

    Existing outputs are never overwritten. With ``resume``, an output is reused if its stage's
    input files are unchanged. Any other existing output raises ``FileExistsError``. Changes to a
    stage's code or parameters are not detected, so use a new ``output_dir`` after changing them.
    """
    output_dir = output_dir or make_unique_path(spark, "results")
    source_path = get_table_path(data_dir, "documents")
    for name, stage in stages:
        target_path = f"{output_dir}/{name}"
        source_fingerprint = files.fingerprint(spark, source_path)
        if not files.exists(spark, target_path):
            staging_path = f"{target_path}-unfinished-{uuid.uuid4().hex}"
            with scratch_scope(spark):
                stage(spark, spark.read.parquet(source_path), data_dir).write.parquet(
                    staging_path
                )
            files.write_control_file(
                spark, f"{staging_path}/{_LINEAGE_FILE}", source_fingerprint
            )
            files.move(spark, staging_path, target_path)
        elif not resume:
            raise FileExistsError(
                f"{target_path} exists; resume that run or choose another folder"
            )
        elif (
            files.read_control_file(spark, f"{target_path}/{_LINEAGE_FILE}")
            != source_fingerprint
        ):
            raise FileExistsError(
                f"{target_path} was made from other input than {source_path}"
            )
        source_path = target_path
    return spark.read.parquet(source_path)
