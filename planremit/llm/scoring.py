"""Document scoring with a log-bilinear language model trained on the corpus itself.

The network predicts a token's *class*: each frequent word has its own class, and other words are
bucketed by suffix (their last two bytes). Within a class, token probabilities come from exact
counts with add-one smoothing, and each suffix class reserves one pseudocount for unknown words.
Probabilities therefore sum to one over the whole vocabulary, which stays in a DataFrame and can be
of any size. Tokens are compared as 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from planremit.llm.arrays import chunks, mix64, split_words
from planremit.llm.frames import (
    materialize_and_clean_shuffle,
    select_texts,
    use_small_arrow_batches,
)
from planremit.llm.log_bilinear import LogBilinear

WORD_CLASSES = 1024
ENDING_CLASSES = 512
# Maximum number of token counts held in memory per task; rarer tokens are looked up with a join.
MAX_COMMON_TOKENS = 150_000
# Average task models at these sixteenths of an epoch; more often early on, when they can diverge.
AVERAGED_AFTER = (1, 4, 16)

_END_TOKEN = 0


class _Tokens(NamedTuple):
    """Hashes and suffix classes of each text's words, followed by an end-of-text token."""

    hashes: np.ndarray
    endings: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class _Vocabulary:
    """The `common` tokens in descending order of training `counts`, and the `mass` of each class."""

    common: pd.Index
    counts: np.ndarray
    mass: np.ndarray
    train_tokens: int
    train_types: int

    def network(self, state: np.ndarray | None = None) -> LogBilinear:
        return LogBilinear(self.mass / self.mass.sum(), state)

    def encode(self, tokens: _Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's rank in `common` (or -1), the two preceding classes and its class."""
        ranks = self.common.get_indexer(tokens.hashes)
        has_word_class = (ranks >= 0) & (ENDING_CLASSES + ranks < len(self.mass))
        classes = np.where(has_word_class, ENDING_CLASSES + ranks, tokens.endings)
        columns = [classes]
        for _ in range(2):
            columns.append(np.roll(columns[-1], 1))
            columns[-1][tokens.bounds[:-1]] = len(self.mass)
        return ranks, np.stack(columns[1:], axis=1), classes


def _tokenize(texts: pa.Array) -> _Tokens:
    words = split_words(texts)
    penultimate_bytes = words.data[np.maximum(words.ends - 2, words.starts)].astype(
        np.uint64
    )
    suffix_classes = mix64(
        penultimate_bytes << 8 | words.data[words.ends - 1]
    ) % np.uint64(ENDING_CLASSES)
    with_end_tokens = (
        np.insert(x.view(np.int64), words.bounds[1:], _END_TOKEN)
        for x in (words.hashes, suffix_classes)
    )
    return _Tokens(*with_end_tokens, words.bounds + np.arange(len(words.bounds)))


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Count each (`token`, `ending`) in all rows (`seen`) and in training rows (`trained`)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            tokens = _tokenize(chunk["text"])
            codes, unique_tokens = pd.factorize(tokens.hashes)
            suffix_classes = np.zeros(len(unique_tokens), np.int16)
            suffix_classes[codes] = tokens.endings
            training = np.repeat(np.asarray(chunk["training"]), np.diff(tokens.bounds))
            counts = np.bincount(codes), np.bincount(
                codes[training], minlength=len(unique_tokens)
            )
            names = ["token", "ending", "seen", "trained"]
            yield pa.record_batch([unique_tokens, suffix_classes, *counts], names)

    return (
        texts.mapInArrow(
            count_partition, "token long, ending short, seen long, trained long"
        )
        .groupBy("token", "ending")
        .agg(F.sum("seen").alias("seen"), F.sum("trained").alias("trained"))
    )


def _build_vocabulary(counts: DataFrame) -> _Vocabulary:
    """Build the vocabulary from token counts.

    The collected histogram has at most one row per suffix class and log-frequency bucket, with
    four buckets per doubling.
    """
    freq_bucket = floor(4 * log2("seen"))
    n_known = count_if(col("trained") > 0)
    histogram = (
        counts.groupBy("ending", freq_bucket.alias("level"))
        .agg(
            count("*").alias("types"),
            n_known.alias("known"),
            F.sum("trained").alias("trained"),
        )
        .toArrow()
        .to_pandas()
    )
    cumulative_types = histogram.groupby("level")["types"].sum()[::-1].cumsum()
    cutoff_bucket = max(
        cumulative_types.index[cumulative_types > MAX_COMMON_TOKENS], default=-1
    )
    common = counts.where(freq_bucket > int(cutoff_bucket)).toArrow().to_pandas()
    common = common.sort_values(["trained", "token"], ascending=False)

    top_words = common[common["trained"] > 0].head(WORD_CLASSES)
    smoothed_counts = histogram["trained"] + histogram["known"]
    mass = np.bincount(histogram["ending"], smoothed_counts, ENDING_CLASSES)
    mass = (
        mass
        + 1
        - np.bincount(top_words["ending"], top_words["trained"] + 1, ENDING_CLASSES)
    )
    return _Vocabulary(
        pd.Index(common["token"]),
        common["trained"].to_numpy(),
        np.concatenate([mass, top_words["trained"] + 1]),
        int(histogram["trained"].sum()),
        int(histogram["known"].sum()),
    )


def _train_and_average(
    texts: DataFrame, vocabulary: _Vocabulary, state: np.ndarray
) -> np.ndarray:
    """Train a model replica per partition and average the replicas, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, weight = vocabulary.network(state), 0.0
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for chunk in chunks(batches):
            _, contexts, classes = vocabulary.encode(_tokenize(chunk["text"]))
            network.learn(contexts, classes, rng)
            weight += len(classes)
        if weight:
            indices = np.arange(len(state), dtype=np.int32)
            weights = np.full(len(state), weight)
            yield pa.record_batch(
                {"place": indices, "value": network.state, "weight": weights}
            )

    averaged = (
        texts.mapInArrow(train_partition, "place int, value float, weight double")
        .groupBy("place")
        .agg((F.sum(col("value") * col("weight")) / F.sum("weight")).alias("value"))
        .toArrow()
    )
    return averaged.sort_by("place")["value"].to_numpy() if averaged.num_rows else state


def _score_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: _Vocabulary, state: np.ndarray
):
    """Yield each text's partial scores from the model and common counts, and its `rare` tokens."""
    network = vocabulary.network(state)
    counts = np.append(vocabulary.counts, 0)
    log_counts = np.log10(counts + 1)
    log_mass = np.log10(vocabulary.mass)
    for chunk in chunks(batches):
        tokens = _tokenize(chunk["text"])
        ranks, contexts, classes = vocabulary.encode(tokens)
        log_prob_per_count = (
            network.log_probabilities(contexts, classes) / math.log(10)
            - log_mass[classes]
        )
        starts = tokens.bounds[:-1]
        rare_indices = np.flatnonzero(ranks < 0)
        rare_bounds = np.searchsorted(rare_indices, tokens.bounds).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(tokens.bounds),
                "known": np.add.reduceat(counts[ranks] > 0, starts, dtype=np.int64),
                "shares": np.add.reduceat(log_counts[ranks], starts),
                "per_share": np.add.reduceat(log_prob_per_count, starts),
                "rare": pa.ListArray.from_arrays(
                    rare_bounds, tokens.hashes[rare_indices]
                ),
            }
        )


def score_documents(
    documents: DataFrame, training: Column | None = None, epochs: int = 1
) -> DataFrame:
    """Train on all tokens of the rows where `training` is true (default: all) and score every row.

    Texts are split on ASCII whitespace, ASCII-lowercased and given an end-of-text token, so a null
    or empty text has one token. For every row, regardless of its id, returns `doc_id`, `n_tokens`,
    `n_known` (tokens seen in training), `train_tokens`, and two log10 probabilities of the text:
    `base_score` under an add-one smoothed unigram model and `score` under the trained model.
    Duplicate rows are counted separately. Without training data, all classes are equally likely.
    As with any gradient descent, `score` varies slightly with row order and partitioning.
    """
    use_small_arrow_batches(documents.sparkSession)
    is_training = lit(True) if training is None else coalesce(training, lit(False))
    texts = select_texts(documents, is_training.alias("training"))
    counts = materialize_and_clean_shuffle(
        _count_tokens(texts.drop("doc_id")), "token-counts"
    )
    vocabulary = _build_vocabulary(counts)

    state, bucket = vocabulary.network().state, pmod(xxhash64("text"), lit(16))
    for _ in range(epochs):
        for start, end in pairwise((0, *AVERAGED_AFTER)):
            train_subset = texts.where(col("training") & bucket.between(start, end - 1))
            state = _train_and_average(train_subset.select("text"), vocabulary, state)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _score_batches(batches, vocabulary, state)

    scored = texts.drop("training").mapInArrow(
        score_partition,
        "doc_id long, n_tokens long, known long, shares double, per_share double, rare array<long>",
    )
    scored = materialize_and_clean_shuffle(
        scored.withColumn("row", monotonically_increasing_id()), "scores"
    )
    # This join is not skewed: all hot keys are common tokens, which have already been scored.
    rare_scores = (
        scored.select("row", explode("rare").alias("token"))
        .join(counts.where("trained > 0"), "token")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("trained") + 1)).alias("rare_shares"),
        )
    )
    log_count_sum = col("shares") + coalesce("rare_shares", lit(0.0))
    log_normalizer = math.log10(vocabulary.train_tokens + vocabulary.train_types + 1)
    return scored.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("known") + coalesce("rare_known", lit(0))).alias("n_known"),
        lit(vocabulary.train_tokens).cast("long").alias("train_tokens"),
        (log_count_sum - col("n_tokens") * log_normalizer).alias("base_score"),
        (log_count_sum + col("per_share")).alias("score"),
    )
