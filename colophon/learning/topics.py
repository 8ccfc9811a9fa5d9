"""Topic modelling of article titles.

Titles are too short to mix topics, so each is modelled as drawn from a single one. The model is
fitted by expectation maximisation (EM). Each iteration is one pass over all titles: tasks score
them in NumPy batches, and Spark sums the word counts. No words are dropped. Feature hashing into a
fixed number of slots bounds the model size, and uninformative words are down-weighted.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from colophon.learning.mixture import Mixture, Titles, initialize_mixture
from colophon.operators.ranking import top_k_per_group
from colophon.operators.relations import article_facts, authorship, find_hot_ids
from colophon.operators.skew import Lookup
from colophon.workspace import checkpoint, checkpoint_measured, write_scratch

N_SLOTS = 2**18
N_TOP_WORDS = 8
# Maximum sample size for initialising the model. Later iterations use all titles.
START_TITLES = 10_000
# EM stops once an iteration improves the log-likelihood by less than this many nats per title.
TOLERANCE = 0.01

# Relative document frequency at which a word gets half the weight of a rare one.
_COMMON_SHARE = 0.01
# Total word weight of every title, so that long titles do not dominate.
_TITLE_WEIGHT = 5.0

Batches = Iterator[pa.RecordBatch]
TitleReader = Callable[[pa.ListArray], Titles]


def _word_weights(titles: DataFrame, n_titles: int) -> np.ndarray:
    """Return a positive weight per slot, low for very common words and those in only one title."""
    doc_freqs = (
        titles.select(explode("slots").alias("slot")).groupBy("slot").count().toArrow()
    )
    counts = np.ones(N_SLOTS)
    counts[doc_freqs["slot"].to_numpy()] = doc_freqs["count"].to_numpy()
    return (
        (1.001 - 1 / counts)
        * _COMMON_SHARE
        / (_COMMON_SHARE + counts / max(n_titles, 1))
    )


def _run_em_step(
    titles: DataFrame, vectorize: TitleReader, model: Mixture
) -> tuple[Mixture, float]:
    """Run one EM iteration. Return the updated model and the old model's log-likelihood ratio."""
    topics = [f"topic_{i}" for i in range(len(model.counts))]

    def compute_partial_counts(batches: Batches) -> Batches:
        for batch in batches:
            title_batch = vectorize(batch["slots"])
            posteriors, log_lik = model.chances(title_batch)
            stats = title_batch.credited(posteriors)
            log_liks = np.full(len(stats.slots), log_lik / max(len(stats.slots), 1))
            yield pa.record_batch(
                [stats.slots, log_liks, *stats.counts], ["slot", "fit", *topics]
            )

    schema = "slot int, fit double, " + ", ".join(f"{topic} double" for topic in topics)
    totals = (
        titles.select("slots")
        .mapInArrow(compute_partial_counts, schema)
        .groupBy("slot")
        .sum("fit", *topics)
    )
    slots, log_liks, *counts = (
        col.to_numpy() for col in totals.toArrow().sort_by("slot").columns
    )
    return Mixture(slots, np.array(counts)), log_liks.sum()


def _fit_mixture(
    titles: DataFrame, n_titles: int, vectorize: TitleReader, n_topics: int, seed: int
) -> Mixture:
    bucket = pmod(xxhash64("id"), lit(max(n_titles, 1)))
    sample_df = (
        titles.filter(bucket < 2 * START_TITLES)
        .orderBy(bucket, "id")
        .limit(START_TITLES)
    )
    sample = sample_df.select("slots").toArrow()["slots"].combine_chunks()
    model = initialize_mixture(vectorize(sample), n_topics, seed)
    log_lik = -np.inf
    prev_log_lik = -np.inf
    while n_titles and (
        log_lik == -np.inf or log_lik - prev_log_lik > TOLERANCE * n_titles
    ):
        prev_log_lik = log_lik
        model, log_lik = _run_em_step(titles, vectorize, model)
    return model


def _assign_topics(
    titles: DataFrame, vectorize: TitleReader, model: Mixture
) -> DataFrame:
    def assign(batches: Batches) -> Batches:
        for batch in batches:
            posteriors, _ = model.chances(vectorize(batch["slots"]))
            is_empty = batch["slots"].value_lengths().to_numpy() == 0
            topic = pa.array(posteriors.argmax(axis=0), pa.int32(), mask=is_empty)
            confidence = pa.array(posteriors.max(axis=0), mask=is_empty)
            columns = [batch["id"], batch["words"], topic, confidence]
            yield pa.record_batch(columns, ["id", "words", "topic", "confidence"])

    return titles.mapInArrow(
        assign, "id bigint, words array<string>, topic int, confidence double"
    )


def _top_words(assignments: DataFrame) -> Lookup:
    """Return (topic, top_words), ranking words by both frequency and specificity to the topic."""
    by_word = assignments.select("topic", explode("words").alias("word")).groupBy(
        "topic", "word"
    )
    relevance = (
        F.col("count") ** 3 / F.sum("count").over(Window.partitionBy("word")) ** 2
    )
    rank = row_number().over(
        Window.partitionBy("topic").orderBy(desc("typicality"), "word")
    )
    return Lookup.of(
        by_word.count()
        .withColumn("typicality", relevance)
        .withColumn("place", rank)
        .filter(F.col("place") <= N_TOP_WORDS)
        .groupBy("topic")
        .agg(
            sort_array(collect_list(struct("place", "word")))["word"].alias("top_words")
        )
    )


def article_topics(articles: DataFrame, n_topics: int = 20, seed: int = 1) -> DataFrame:
    """Return (id, topic, top_words, confidence): each article's top topic and its probability.

    The last three columns are null only if the title has no letter or digit.
    """
    text = regexp_replace(lower("title"), r"</?\w+>", " ")
    words = array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0))
    slots = transform("words", lambda word: pmod(F.hash(word), lit(N_SLOTS)))
    has_words = size("words") > 0
    titles, n_nonempty = checkpoint_measured(
        article_facts(articles, title=F.max("title"))
        .select(
            F.col("article_id").alias("id"), coalesce(words, array()).alias("words")
        )
        .withColumn("slots", slots),
        count_if(has_words),
    )
    weights = _word_weights(titles, n_nonempty)
    vectorize = partial(Titles.of, word_weights=weights, title_weight=_TITLE_WEIGHT)
    model = _fit_mixture(
        titles.filter(has_words), n_nonempty, vectorize, n_topics, seed
    )
    assignments = write_scratch(
        _assign_topics(titles, vectorize, model), "assigned-titles"
    )
    enriched = _top_words(assignments).join_onto(assignments, "topic", "left")
    return enriched.select("id", "topic", "top_words", "confidence")


def topic_report(articles: DataFrame, topics: DataFrame, k: int = 3) -> DataFrame:
    """Return each topic's top words and ``n_articles``, with one row per top-``k`` author.

    Ties are kept. Articles without a topic are reported under a null topic, and a topic without
    identified authors has one row with a null author.
    """
    assignments = write_scratch(topics.select("id", "topic", "top_words"), "topics")
    sizes = assignments.groupBy("topic", "top_words").agg(
        count("*").alias("n_articles")
    )
    by_article = assignments.select(
        F.col("id").alias("article_id"), F.col("topic").alias("number")
    )
    counts = (
        find_hot_ids(articles, "authors.id")
        .join(authorship(articles), by_article, "article_id")
        .groupBy("number", "author_id")
        .agg(count("*").alias("author_articles"))
    )
    top_authors = top_k_per_group(
        checkpoint(counts), ["number"], "author_articles", k, "author_rank"
    )
    return sizes.join(
        top_authors, F.col("topic").eqNullSafe(F.col("number")), "left"
    ).select(*sizes.columns, "author_rank", "author_id", "author_articles")
