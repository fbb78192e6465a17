"""The topics that the workspace discusses, by latent Dirichlet allocation over its channels."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from chatmart.functions.text import word_counts
from chatmart.operators.enrich import channel_names
from chatmart.operators.joins import lookup_join
from chatmart.operators.numbering import number_rows
from chatmart.scratch import checkpoint, stage
from chatmart.sources.tables import create_empty_df

_TOPIC_MIX_SCHEMA = {
    "channel_id": "string",
    "topic_rank": "int",
    "topic": "int",
    "share": "double",
    "topic_words": "string",
}

_TOP_WORDS_PER_TOPIC = 8


def _vocabulary(counts: DataFrame, max_features: int) -> tuple[DataFrame, int]:
    """Every `word` with its `rank`, `position` and `rarity`, and the number of positions.

    `rarity` is the inverse channel frequency. It is close to 0 for a filler word, which every channel
    has, so no stop list is needed. Words beyond `max_features` wrap around and share positions.
    """
    channels = counts.select("channel_id").distinct().count()
    rarity = F.expr(f"ln(({channels} + 1) / count(*)) AS rarity")
    words = counts.groupBy("word").agg(rarity, F.expr("sum(uses) AS total"))
    ranked = number_rows(words, [F.expr("-total * rarity"), "word"], "rank")
    return ranked.withColumn(
        "position", F.expr(f"INT((rank - 1) % {max_features})")
    ), min(ranked.count(), max_features)


def _vectorize_channels(
    counts: DataFrame, vocabulary: DataFrame, features: int
) -> DataFrame:
    """Each channel's weighted word counts as a sparse vector, which has `features` entries at most."""
    # SQL has no constructor for a sparse vector, but it can read one from its JSON form.
    as_json = f"""to_json(named_struct('features', named_struct(
        'type', 0, 'size', {features}, 'indices', entries.position, 'values', entries.weight)))"""
    vector = F.from_json(
        F.expr(as_json), StructType([StructField("features", VectorUDT())])
    )
    return (
        lookup_join(counts, vocabulary, "word")
        .groupBy("channel_id", "position")
        .agg(F.expr("sum(uses * rarity) AS weight"))
        .groupBy("channel_id")
        .agg(F.expr("sort_array(collect_list(struct(position, weight))) AS entries"))
        .select("channel_id", vector["features"].alias("features"))
    )


def _fit_topic_mixes(counts: DataFrame, max_features: int, learner: LDA) -> DataFrame:
    """The columns of `_MIX`. A position that words share is shown as the weightiest of them."""
    vocabulary, features = _vocabulary(counts, max_features)
    # Inference costs far more than the vectors' size suggests, so they are spread over all cores.
    cores = counts.sparkSession.sparkContext.defaultParallelism
    documents = checkpoint(
        _vectorize_channels(counts, vocabulary, features).repartition(
            cores, "channel_id"
        )
    )
    model = learner.fit(documents)

    leading = model.describeTopics(_TOP_WORDS_PER_TOPIC).selectExpr(
        "topic", "posexplode(termIndices) AS (place, position)"
    )
    labels = (
        vocabulary.filter(f"rank <= {features}")
        .join(F.broadcast(leading), "position")
        .groupBy("topic")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(place, word))).word, ' ') AS topic_words"
            )
        )
    )
    ranked = (
        "sort_array(transform(shares, (share, topic) -> struct(share, topic)), false)"
    )
    return (
        model.transform(documents)
        .withColumn("shares", vector_to_array("topicDistribution"))
        .selectExpr("channel_id", f"posexplode({ranked}) AS (place, entry)")
        .selectExpr(
            "channel_id", "place + 1 AS topic_rank", "entry.topic", "entry.share"
        )
        .join(F.broadcast(labels), "topic", "left")
    )


def channel_topics(
    messages: DataFrame,
    channels: DataFrame,
    topics: int = 12,
    iterations: int = 20,
    max_features: int = 1 << 18,
    seed: int = 1,
) -> DataFrame:
    """One row for each channel and topic, largest share first, with the topic's leading words.

    Every word of every message counts, and each of the `iterations` passes over all channels. The model
    has `topics` times `max_features` numbers at most. A stored channel without any word has one row,
    with a null topic.
    """
    counts = stage(word_counts(messages, "channel_id"))
    learner = LDA(
        k=topics, maxIter=iterations, subsamplingRate=1.0, learningOffset=1.0, seed=seed
    )
    mixes = (
        create_empty_df(messages.sparkSession, _TOPIC_MIX_SCHEMA)
        if counts.isEmpty()
        else _fit_topic_mixes(counts, max_features, learner)
    )
    return channel_names(channels).join(
        mixes.select(*_TOPIC_MIX_SCHEMA), "channel_id", "full"
    )
