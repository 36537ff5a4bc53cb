"""Discover recurring disruption causes in the free-text comments.

Comments also mention streets, traffic measures and advice, so only the causal clauses are used when a comment
has any. Frequently co-occurring words are grouped into topics, and each comment is assigned the topic with the
highest IDF-weighted word overlap. The category is not used, so a topic may span several categories.
The number of topics is inferred from the data.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from wayfeed.functions import alias_columns
from wayfeed.operators.graph import connected_components
from wayfeed.operators.joins import MaterializedFrame, lookup_join, materialize
from wayfeed.operators.merge import get_latest_records
from wayfeed.operators.ordered import over, top_n_per_key
from wayfeed.session import checkpoint, resolve_output_dir
from wayfeed.sources.inputs import read_input
from wayfeed.sources.table import Table

# English connectives that introduce a causal clause.
CONNECTIVES = (
    "while",
    "because of",
    "because",
    "due to",
    "owing to",
    "caused by",
    "following",
    "after",
)
# Minimum document frequency: a word must appear in this many comments, regardless of table size.
MIN_COMMENTS = 3
# Two words are linked if they co-occur within this window in at least this fraction of the comments containing either.
COOCCURRENCE_WINDOW = 3
MIN_COOCCURRENCE_RATIO = 0.65
LABEL_WORDS = 6


def _tokenize_comments(disruptions: DataFrame) -> DataFrame:
    """Split each comment's causal clauses (or its full text) into distinct non-stop words, indexed by ``place``."""
    clauses_sql = rf"regexp_extract_all(comments, r'(?i)\b(?:{'|'.join(CONNECTIVES)})\s([^.;!?]++)', 1)"
    text_sql = f"coalesce(nullif(array_join({clauses_sql}, ' '), ''), comments)"
    tokens_sql = (
        rf"array_distinct(regexp_extract_all(lower({text_sql}), r'\p{{L}}{{2,}}', 0))"
    )
    return disruptions.selectExpr(
        "* EXCEPT (comments)", f"posexplode({tokens_sql}) AS (place, word)"
    ).filter(
        f"word NOT IN ({', '.join(map(repr, StopWordsRemover.loadDefaultStopWords('english')))})"
    )


def discover_topics(
    silver_df: DataFrame, min_comments: int = MIN_COMMENTS
) -> DataFrame:
    """Return one row per vocabulary ``word`` with its ``weight``, ``topic`` label and the topic's total weight."""
    comments = silver_df.filter("comments != ''").select("id", "comments")
    tokens = checkpoint(_tokenize_comments(comments))
    idf_sql = f"CAST(ln(1 + {comments.count()} / count(*)) AS DECIMAL(5, 3))"
    word_stats = tokens.groupBy("word").agg(
        *alias_columns(uses="count(*)", usual_place="avg(place)", weight=idf_sql)
    )
    vocabulary = materialize(word_stats.filter(f"uses >= {min_comments}"))
    occurrences = lookup_join(
        tokens.select("id", "place", "word"),
        vocabulary.select("word", "uses"),
        ["word"],
    )
    components = connected_components(
        _build_cooccurrence_edges(occurrences)
    ).selectExpr("node AS word", "component")
    topic_words = vocabulary.df.join(components, "word", "left")
    topic_words = checkpoint(
        topic_words.withColumn("component", coalesce("component", "word"))
    )
    labels = (
        top_n_per_key(
            topic_words, ["component"], "uses DESC, word", LABEL_WORDS, "turn"
        )
        .groupBy("component")
        .agg(
            *alias_columns(
                topic="concat_ws(' ', sort_array(collect_list(struct(usual_place, word))).word)"
            )
        )
        .join(
            topic_words.groupBy("component").agg(
                *alias_columns(topic_weight="sum(weight)")
            ),
            "component",
        )
    )
    return lookup_join(topic_words, labels, ["component"]).select(
        "word", "weight", "topic", "topic_weight"
    )


def _build_cooccurrence_edges(occurrences: DataFrame) -> DataFrame:
    """Return word pairs that meet the co-occurrence threshold. Each window holds one comment's vocabulary words."""
    comment_window = over(["id"], "place")
    next_words_sql = ", ".join(
        f"lead(struct(word, uses), {offset + 1}) {comment_window}"
        for offset in range(COOCCURRENCE_WINDOW)
    )
    return (
        occurrences.selectExpr("word", "uses", f"array({next_words_sql}) AS following")
        .selectExpr("word", "uses", "explode(following) AS other")
        .filter("other IS NOT NULL")
        .groupBy(
            *alias_columns(
                a="least(word, other.word)",
                b="greatest(word, other.word)",
                both_uses="uses + other.uses",
            )
        )
        .agg(*alias_columns(together="count(*)"))
        .filter(f"together >= {MIN_COOCCURRENCE_RATIO} * (both_uses - together)")
    )


def tag_topics(
    disruptions: DataFrame, topic_words: DataFrame | MaterializedFrame
) -> DataFrame:
    """Return each disruption's best ``topic`` and the matched fraction of its weight, or nulls if no topic matches."""
    scores = (
        lookup_join(
            _tokenize_comments(disruptions.select("id", "comments")),
            topic_words,
            ["word"],
        )
        .groupBy("id", "topic")
        .agg(
            *alias_columns(
                score="sum(weight)",
                topic_share="double(sum(weight) / max(topic_weight))",
            )
        )
    )
    best_topics = get_latest_records(scores, ["id"], ["score", "topic"]).drop("score")
    return disruptions.select("id", "category").join(best_topics, "id", "left")


def comment_topics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_comments: int = MIN_COMMENTS,
) -> DataFrame:
    """Discover topics in the comments, save their vocabulary, and tag each disruption with a topic."""
    silver_df = read_input(spark, data_dir, "road_disruptions")
    topic_words = Table(
        spark, f"{resolve_output_dir(spark, 'comment_topics', out_dir)}/topic_words"
    )
    topic_words.replace(discover_topics(silver_df, min_comments))
    return tag_topics(silver_df, topic_words.read())
