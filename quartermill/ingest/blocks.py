"""Split text into line-aligned blocks so that a large file can be parsed in parallel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.operators.batches import spread

BLOCK_CHARS = 64 * 1024


def split_into_blocks(
    files: DataFrame, text: Column, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode each file's text into one row per `block`, retaining `keep_cols`, and repartition.

    `part` is the zero-based block index, and `lines_before` counts the lines in preceding blocks.
    Null or empty text yields one empty block. Input with a `start` column consists of file splits
    that were distributed before being read, so it is not repartitioned.
    """

    def count_newlines(block: Column) -> Column:
        return F.octet_length(block) - F.octet_length(F.replace(block, F.lit("\n")))

    block_array = F.regexp_extract_all(
        text, F.lit(rf"(?s).{{1,{BLOCK_CHARS}}}[^\n]*\n?"), 0
    )
    lines_before = F.aggregate(
        F.slice("counts", 1, F.col("part")), F.lit(0), lambda acc, x: acc + x
    )
    blocks = (
        files.select(*keep_cols, block_array.alias("blocks"))
        .withColumn("counts", F.transform("blocks", count_newlines))
        .select(
            *keep_cols, "counts", F.posexplode_outer("blocks").alias("part", "block")
        )
        .select(
            *keep_cols,
            F.zeroifnull("part").alias("part"),
            F.zeroifnull(lines_before).cast("bigint").alias("lines_before"),
            F.coalesce("block", F.lit("")).alias("block"),
        )
    )
    return blocks if "start" in files.columns else spread(blocks, *keep_cols, "part")
