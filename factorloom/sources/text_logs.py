"""Reader for directories of plain-text logs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorloom.operators.groups import lookup_join
from factorloom.runtime import checkpoint


def read_log_lines(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read every line under ``log_dir`` as ``log_file``, ``line_no`` (1-based) and ``line_text``.

    Large files are read in parallel blocks. Each line number is the line's position within its block plus the line
    counts of the preceding blocks in the same file.
    """
    lines = checkpoint(
        spark.read.text(str(log_dir), lineSep="\n", recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("log_file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line_text"),
        )
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("log_file").orderBy("block")
    )
    block_offsets = (
        lines.groupBy("log_file", "block")
        .agg(F.count("*").alias("n_lines"), F.max("position").alias("last_position"))
        .select(
            "log_file",
            "block",
            (cumulative_lines - F.col("last_position")).alias("shift"),
        )
    )
    return lookup_join(lines, block_offsets, ["log_file", "block"]).selectExpr(
        "log_file", "position + shift AS line_no", "line_text"
    )
