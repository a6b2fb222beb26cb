"""Topic modelling with latent Dirichlet allocation (LDA).

Feature hashing retains every word while keeping the feature dimension fixed for any vocabulary size. Common
words are down-weighted by inverse document frequency (IDF).
"""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import IDF, HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions.sql import quote
from factorloom.functions.text import words_sql
from factorloom.models.preparation import FEATURES
from factorloom.models.training import SEED, repartition_for_training
from factorloom.operators.groups import lookup_join
from factorloom.runtime import checkpoint

WORD_BUCKETS = 1 << 15

_ROWS_PER_TASK = 2_500
# The topic-word Dirichlet prior applies to every hash bucket, including empty ones.
_TOPIC_WORD_PRIOR = 0.01


def fit_topics(
    df: DataFrame, text: str, n_texts: int, n_topics: int, passes: int, buckets: int
) -> PipelineModel:
    """Fit LDA by variational Bayes (Hoffman, Blei and Bach, 2010), using all ``n_texts`` documents in each pass."""
    if n_texts == 0:
        raise ValueError("there are no texts to find topics in")
    tokeniser = SQLTransformer(
        statement=f"SELECT *, {words_sql(text)} AS _words FROM __THIS__"
    )
    vectoriser = HashingTF(inputCol="_words", outputCol="_counts", numFeatures=buckets)
    # Checkpoint first, because repartitioning a large table scans it up to three times.
    counts = checkpoint(
        vectoriser.transform(tokeniser.transform(df.select(text))).select("_counts")
    )
    counts = checkpoint(repartition_for_training(counts, n_texts, _ROWS_PER_TASK))
    idf_model = IDF(inputCol="_counts", outputCol=FEATURES).fit(counts)
    estimator = LDA(
        k=n_topics,
        maxIter=passes,
        subsamplingRate=1.0,
        learningOffset=0.1,
        topicConcentration=_TOPIC_WORD_PRIOR,
        optimizeDocConcentration=False,
        topicDistributionCol="_topics",
        seed=SEED,
    )
    return PipelineModel(
        [tokeniser, vectoriser, idf_model, estimator.fit(idf_model.transform(counts))]
    )


def with_topic_distribution(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the topic distribution ``topic_mix``, which sums to 1, and its zero-based argmax ``main_topic``.

    A document with an all-zero TF-IDF vector gets a uniform distribution and a null ``main_topic``.
    """
    n_topics = model.stages[-1].getK()
    max_weight = F.array_max("_mix")
    uniform = F.array_repeat(F.lit(1 / n_topics), n_topics)
    return (
        model.transform(df)
        .withColumn("_mix", vector_to_array(F.col("_topics")))
        .select(
            *map(quote, df.columns),
            F.when(max_weight > 0, F.array_position("_mix", max_weight) - 1)
            .cast("int")
            .alias("main_topic"),
            F.when(max_weight > 0, F.col("_mix")).otherwise(uniform).alias("topic_mix"),
        )
    )


def top_topic_words(model: PipelineModel, df: DataFrame, top_n: int = 15) -> DataFrame:
    """Map each topic's highest-weighted hash buckets to their most frequent ``word`` in ``df``, for labelling."""
    tokeniser, vectoriser, _, lda_model = model.stages
    counts = (
        tokeniser.transform(df)
        .select(F.explode("_words").alias("word"))
        .groupBy("word")
        .count()
    )
    bucket = F.unwrap_udt("_counts")["indices"][0].alias("bucket")
    words = vectoriser.transform(counts.withColumn("_words", F.array("word"))).select(
        "word", "count", bucket
    )
    top_buckets = lda_model.describeTopics(top_n).selectExpr(
        "*", "posexplode(termIndices) AS (place, bucket)"
    )
    ranked = top_buckets.selectExpr(
        "topic", "place + 1 AS word_rank", "bucket", "termWeights[place] AS weight"
    )
    frequency_window = Window.partitionBy("topic", "word_rank").orderBy(
        F.desc("count"), "word"
    )
    joined = lookup_join(words, ranked, ["bucket"], "inner").withColumn(
        "place", F.row_number().over(frequency_window)
    )
    return joined.where("place = 1").select("topic", "word_rank", "word", "weight")
