"""Document scoring by masked pseudo-log-likelihood (Salazar et al., 2020).

Each token is predicted from its left and right context, and the log-probabilities are summed:

    P(token | context) = P(class | context) * P(token | class)

A window network models the first factor. The most frequent tokens each have their own class, and
the rest are bucketed by capitalization and frequency. The second factor comes from exact token
counts over the whole corpus. Counts of frequent tokens are broadcast. The remaining counts stay in
a table and are joined, so the vocabulary size is unbounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewalk.llm.rows import add_columns, list_array, map_texts, checkpoint_as_table
from edgewalk.llm.tokens import PUNCTUATION, WHITE_SPACE, Tokenizer, Tokens, mix64
from edgewalk.llm.window_network import Adam, WindowNetwork
from edgewalk.plans.checkpoints import CountedFrame
from edgewalk.plans.skew import skew_join

_TOKENIZER = Tokenizer(WHITE_SPACE, PUNCTUATION, fold_case=False)
# Output classes: one per top-ranked token, two per frequency-rank band, and one for rare tokens.
_OWN_CLASSES, _BANDS = 63, 8
_RARE_CLASS = _OWN_CLASSES + 2 * _BANDS
# Input symbols: padding, the classes, and the top-ranked tokens, which have their own embeddings.
_PADDING, _OWN_VECTORS = 0, 1024
_NETWORK = WindowNetwork(
    symbols=_RARE_CLASS + 2 + _OWN_VECTORS, classes=_RARE_CLASS + 1
)
_TOKENS_PER_STEP = 512
_TOKENS_PER_PASS = 1024
_TOKENS_PER_COUNT_BATCH = 1 << 22


@dataclass(frozen=True)
class _Vocabulary:
    """Frequent tokens by descending count. Rank-indexed arrays end with an entry for rare tokens.

    Rare tokens use add-one smoothing: each has a weight of its count plus one, and an unseen token
    has a weight of one. ``rare_weight`` is the sum of the rare weights plus one for unseen tokens.
    """

    tokens: np.ndarray
    counts: np.ndarray
    rare_weight: int

    @cached_property
    def index(self) -> pd.Index:
        return pd.Index(self.tokens)

    @cached_property
    def classes(self) -> np.ndarray:
        ranks = np.arange(len(self.tokens))
        bands = np.minimum(
            np.log2(np.maximum(ranks / _OWN_CLASSES, 1)).astype(int), _BANDS - 1
        )
        band_classes = _OWN_CLASSES + 2 * bands + (self.tokens & 1)
        return np.append(
            np.where(ranks < _OWN_CLASSES, ranks, band_classes), _RARE_CLASS
        )

    @cached_property
    def symbols(self) -> np.ndarray:
        symbols = self.classes + 1
        top_ranks = np.arange(min(len(self.tokens), _OWN_VECTORS))
        symbols[top_ranks] = _RARE_CLASS + 2 + top_ranks
        return symbols

    @cached_property
    def class_weights(self) -> np.ndarray:
        return np.bincount(self.classes, np.append(self.counts, self.rare_weight))

    @cached_property
    def log_shares(self) -> np.ndarray:
        return np.log(np.append(self.counts, 1) / self.class_weights[self.classes])


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A fitted model: the frequent-token vocabulary, rare-token counts and network weights."""

    lexicon: _Vocabulary
    rare: CountedFrame
    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        epochs: int = 1,
        merges: int = 3,
        mask_rate: float = 0.15,
        frequent_tokens: int = 1 << 18,
        seed: int = 0,
    ) -> MaskedLanguageModel:
        """Count all tokens in ``docs (text)`` and train on every document.

        Each epoch samples a new ``mask_rate`` fraction of each text's positions as targets. Tasks
        train replicas of the network on their partitions, and Spark averages the replicas
        ``merges`` times per epoch, so the weights depend slightly on the partitioning. The counts
        of at most ``frequent_tokens`` tokens are broadcast. Null texts are treated as empty, rows
        are not deduplicated, and empty input yields a model that treats every token as unseen.
        """
        counts = map_texts(docs, _count_tokens, "token BIGINT, count BIGINT")
        counts = checkpoint_as_table(
            counts.groupBy("token").agg(F.sum("count").alias("count"))
        ).df
        cutoff = _frequency_cutoff(counts, frequent_tokens)
        frequent = counts.where(F.col("count") > cutoff).toArrow()
        frequent = frequent.sort_by([("count", "descending"), ("token", "ascending")])
        rare = checkpoint_as_table(counts.where(F.col("count") <= cutoff))
        rare_weight = (rare.df.agg(F.sum("count")).first()[0] or 0) + rare.rows + 1
        lexicon = _Vocabulary(
            frequent["token"].to_numpy(), frequent["count"].to_numpy(), rare_weight
        )

        lexicon_bc = docs.sparkSession.sparkContext.broadcast(lexicon)
        class_priors = np.maximum(
            lexicon.class_weights / lexicon.class_weights.sum(), 1e-9
        )
        parameters = _NETWORK.initial_parameters(class_priors, seed)
        for round_index in range(epochs * merges):
            shard = docs.where(
                F.pmod(F.xxhash64("text"), F.lit(merges)) == round_index % merges
            )
            train = partial(
                _train_partition, lexicon_bc, parameters, mask_rate, seed + round_index
            )
            replicas = map_texts(
                shard, train, "examples BIGINT, parameters ARRAY<FLOAT>"
            )
            parameters = _average_parameters(replicas, parameters)
        return cls(lexicon, rare, parameters)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_tokens, log_likelihood, pseudo_perplexity)`` for each row.

        Tokenization is case-sensitive and splits on whitespace and ASCII punctuation, keeping each
        punctuation mark as a token. Every token is scored, using natural logarithms. Texts that
        are null or have no tokens get a log-likelihood of 0 and a null perplexity. Rows are scored
        independently, even if their ids are null or duplicated. Other columns are ignored.
        """
        lexicon_bc = docs.sparkSession.sparkContext.broadcast(self.lexicon)
        schema = "n_tokens BIGINT, partial DOUBLE, rare ARRAY<BIGINT>"
        score_batch = partial(_score_texts, lexicon_bc, self.parameters)
        scored = add_columns(docs.select("doc_id", "text"), "text", score_batch, schema)
        scored = checkpoint_as_table(
            scored.drop("text").withColumn("row", F.monotonically_increasing_id())
        ).df

        rare_counts = skew_join(
            scored.selectExpr("row", "explode(rare) token"), self.rare, ["token"]
        )
        rare_log_weights = rare_counts.groupBy("row").agg(
            F.sum(F.log1p("count")).alias("log_weight")
        )
        log_likelihoods = scored.join(rare_log_weights, "row", "left").selectExpr(
            "doc_id", "n_tokens", "partial + coalesce(log_weight, 0) AS log_likelihood"
        )
        perplexity = F.exp(-F.try_divide("log_likelihood", "n_tokens"))
        return log_likelihoods.withColumn("pseudo_perplexity", perplexity)


def _tokenize(texts: pa.Array) -> Tokens:
    """Tokenize texts into signed hashes whose lowest bit flags an uppercase first letter."""
    tokens = _TOKENIZER(texts)
    first_bytes = tokens.data[tokens.starts]
    is_capitalized = (first_bytes >= ord("A")) & (first_bytes <= ord("Z"))
    return replace(tokens, hashes=(tokens.hashes.view(np.int64) & ~1) | is_capitalized)


def _count_tokens(texts: Iterator[pa.Array]) -> Iterator[tuple]:
    buffered_hashes = []
    for batch in texts:
        buffered_hashes.append(_tokenize(batch).hashes)
        if sum(map(len, buffered_hashes)) >= _TOKENS_PER_COUNT_BATCH:
            yield np.unique(np.concatenate(buffered_hashes), return_counts=True)
            buffered_hashes = []
    if buffered_hashes:
        yield np.unique(np.concatenate(buffered_hashes), return_counts=True)


def _frequency_cutoff(counts: DataFrame, limit: int) -> int:
    """Return the smallest cutoff ``2 ** n - 1`` exceeded by at most ``limit`` token counts."""
    histogram = counts.groupBy(F.length(F.bin("count")).alias("bits")).agg(F.count("*"))
    for bit_length, num_tokens in sorted(histogram.collect(), reverse=True):
        if (limit := limit - num_tokens) < 0:
            return (1 << bit_length) - 1
    return 0


def _iter_example_batches(
    lexicon: _Vocabulary,
    tokens: Tokens,
    ranks: np.ndarray,
    indices: np.ndarray,
    batch_size: int,
) -> Iterator[tuple]:
    """Yield ``(windows, targets)`` for the tokens at ``indices``, in batches of ``batch_size``."""
    radius = _NETWORK.reach
    positions = np.arange(len(ranks)) + radius * (tokens.owners() + 1)
    padded = np.full(len(ranks) + radius * len(tokens.bounds), _PADDING)
    padded[positions] = lexicon.symbols[ranks]
    context_offsets = np.r_[-radius:0, 1 : radius + 1]
    for start in range(0, len(indices), batch_size):
        batch = indices[start : start + batch_size]
        yield padded[positions[batch, None] + context_offsets], lexicon.classes[
            ranks[batch]
        ]


def _train_partition(
    lexicon: Broadcast,
    start: np.ndarray,
    mask_rate: float,
    seed: int,
    texts: Iterator[pa.Array],
) -> Iterator[list]:
    optimizer, num_examples = Adam(start), 0
    for batch in texts:
        tokens = _tokenize(batch)
        # Derive the random draws from the data so a retried task masks the same positions.
        draws = (
            mix64((tokens.hashes + (tokens.starts << 20) + seed).view(np.uint64))
            / 2.0**64
        )
        masked = np.flatnonzero(draws < mask_rate)
        masked = masked[np.argsort(draws[masked])]
        ranks = lexicon.value.index.get_indexer(tokens.hashes)
        for windows, targets in _iter_example_batches(
            lexicon.value, tokens, ranks, masked, _TOKENS_PER_STEP
        ):
            optimizer.step(_NETWORK.gradient(optimizer.parameters, windows, targets))
        num_examples += len(masked)
    if num_examples:
        yield [[num_examples], [optimizer.parameters]]


def _average_parameters(replicas: DataFrame, default: np.ndarray) -> np.ndarray:
    """Average replica parameters weighted by example count, or return ``default`` if empty."""
    values = replicas.select(
        "examples", F.posexplode("parameters").alias("place", "value")
    )
    weighted_mean = F.expr("FLOAT(sum(value * examples) / sum(examples)) AS mean")
    means = values.groupBy("place").agg(weighted_mean).toArrow()
    return means.sort_by("place")["mean"].to_numpy() if len(means) else default


def _score_texts(shared: Broadcast, parameters: np.ndarray, texts: pa.Array) -> list:
    """Return each text's token count, score with rare tokens treated as unseen, and rare tokens."""
    lexicon, tokens = shared.value, _tokenize(texts)
    ranks = lexicon.index.get_indexer(tokens.hashes)
    text_indices = tokens.owners()
    batches = _iter_example_batches(
        lexicon, tokens, ranks, np.arange(len(ranks)), _TOKENS_PER_PASS
    )
    class_log_probs = np.concatenate(
        [[], *(_NETWORK.log_probabilities(parameters, *batch) for batch in batches)]
    )
    scores = np.bincount(
        text_indices, class_log_probs + lexicon.log_shares[ranks], len(texts)
    )
    is_rare = ranks < 0
    rare_tokens = list_array(
        tokens.hashes[is_rare], np.bincount(text_indices[is_rare], minlength=len(texts))
    )
    return [tokens.counts, scores, rare_tokens]
