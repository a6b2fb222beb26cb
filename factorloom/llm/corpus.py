"""DataFrame helpers shared by the corpus operators."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorloom.operators.groups import Lookup, group_sizes, lookup_join
from factorloom.runtime import checkpoint, collect_aggregates
from factorloom.sources import files
from factorloom.validation import require_columns

_MIN_BYTES_PER_TASK = 1 << 20
_SMALL_FILE_BYTES = 128 << 20


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table of texts. Repartition a single small file, which would otherwise use only one core."""
    path = files.join_child_path(data_dir, f"{name}.parquet")
    df = spark.read.parquet(path)
    if (
        files.is_file(spark, path)
        and (size := files.get_size_in_bytes(spark, path)) < _SMALL_FILE_BYTES
    ):
        n_partitions = min(
            spark.sparkContext.defaultParallelism, size // _MIN_BYTES_PER_TASK
        )
        if n_partitions > 1:
            return df.repartition(n_partitions)
    return df


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row with the greatest ``content_col`` value.

    Ids are counted first to avoid shuffling the table when they are already unique.
    """
    require_columns(df, [id_col, content_col])
    df = df.where(F.col(id_col).isNotNull())
    if group_sizes(df, [id_col]).largest <= 1:
        return df
    window = Window.partitionBy(id_col).orderBy(
        F.col("row")[content_col].desc(), F.xxhash64(F.to_json("row"))
    )
    ranked = pack_rows(df, id_col).withColumn("rank", F.row_number().over(window))
    return checkpoint(ranked.where("rank = 1").select("row.*"))


def pack_rows(df: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    return df.select(F.struct("*").alias("row"), *extra_cols)


def unpack_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Unpack ``pack_rows`` output and replace its text, updating any integer ``n_chars`` where the text changed."""
    row = F.col("row").withField("text", text)
    dtype = dict(df.select("row.*").dtypes).get("n_chars")
    if dtype in ("int", "bigint"):
        unchanged = text.eqNullSafe(F.col("row.text"))
        row = row.withField(
            "n_chars",
            F.when(unchanged, F.col("row.n_chars"))
            .otherwise(F.length(text))
            .cast(dtype),
        )
    return df.select(F.inline(F.array(row)))


@dataclass(frozen=True)
class Corpus:
    """One ``doc_id`` and ``text`` row per document in ``texts``, with the total text size in ``n_bytes``."""

    texts: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Corpus":
        """Build a corpus after applying ``deduplicate_by_id`` to the documents."""
        require_columns(docs, ["doc_id", "text"])
        return cls.of_unique(deduplicate_by_id(docs.select("doc_id", "text")))

    @classmethod
    def of_unique(cls, docs: DataFrame) -> "Corpus":
        """Build a corpus from documents whose ids are already unique."""
        texts = docs.select(
            F.col("doc_id").cast("bigint"), F.col("text").cast("string")
        )
        return cls(
            texts,
            collect_aggregates(texts, n_bytes=F.sum(F.octet_length("text")))["n_bytes"]
            or 0,
        )

    def exact_copies(self) -> Lookup:
        """Map each exact duplicate's ``doc_id`` to ``original_id``, the smallest id with the same text."""
        digest = F.unhex(F.sha2("text", 256)).alias("digest")
        digests = checkpoint(
            self.texts.where("text IS NOT NULL").select("doc_id", digest)
        )
        groups = digests.groupBy("digest").agg(
            F.min("doc_id").alias("original_id"), F.count("*").alias("n")
        )
        members = lookup_join(
            digests, groups.where("n > 1").drop("n"), ["digest"], "inner"
        )
        return Lookup.of(
            members.where("doc_id != original_id").select("doc_id", "original_id")
        )

    def originals(self, duplicates: Lookup) -> DataFrame:
        """Return the texts, excluding the duplicates found by ``exact_copies``."""
        return (
            lookup_join(self.texts, duplicates, ["doc_id"])
            .where("original_id IS NULL")
            .drop("original_id")
        )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``start:stop`` spans within each document."""
    window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", F.when(F.col("start") <= prev_max_stop, 0).otherwise(1)
        )
        .withColumn("run", F.sum("opens").over(window))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("run")
    )
