"""Score texts with a causal self-attention model trained on the corpus itself.

Each text is split into lowercase words, tokenized into subwords with a public vocabulary, and
terminated by an end-of-sequence (EOS) token. The model uses a class-factored softmax: attention
predicts the next subword's class, and corpus counts give the subword's probability within that
class. The product is a normalized distribution over the full vocabulary for the cost of a small
softmax.

Training covers every training text and runs in phases. In each phase, all partitions start from
the same weights and run gradient descent on their part of the phase's texts, and the resulting
weights are averaged.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulview.llm.arrays import list_sums
from haulview.llm.attention import (
    WINDOWS_PER_BATCH,
    AttentionModel,
    ModelShape,
    context_windows,
)
from haulview.llm.learning import Adam
from haulview.llm.subwords import EncodedCorpus, SubwordTokenizer, unpack_ids
from haulview.llm.tasks import apply_iterator_udf, sum_over_partitions
from haulview.llm.token_classes import TokenTable
from haulview.llm.word_counts import MAX_COMMON_WORDS, WordCounts
from haulview.operators.joins import join_many_to_one

# Cumulative fraction of the texts at the end of each phase. Parameter averaging works once a short
# warm-up phase has brought the weights near a solution.
PHASES = (0.125, 1.0)
LEARNING_RATE = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A trained attention model, with training word counts for a unigram baseline."""

    counts: WordCounts
    subwords: SubwordTokenizer
    tokens: TokenTable
    shape: ModelShape
    weights: np.ndarray

    def score(self, corpus: EncodedCorpus) -> DataFrame:
        """Return one row per document, containing only ``doc_id`` and the following columns.

        - ``score``: the log10 probability of the text under the model.
        - ``base_score``: the log10 probability under the word unigram baseline.
        - ``n_tokens``: the number of words plus EOS. Empty or null text has only EOS.
        - ``n_known``: how many of those tokens occur in the training texts.
        - ``train_tokens``: the total number of tokens in the training texts.

        Raises ``ValueError`` if the corpus was encoded with a different vocabulary.
        """
        if corpus.subwords.ranks != self.subwords.ranks:
            raise ValueError("the corpus is not encoded in the model's vocabulary")
        score_fn = partial(
            _score_batches, self.subwords.id_type, self.tokens, self.shape, self.weights
        )
        scores_df = corpus.ids.select(
            "key", apply_iterator_udf(score_fn, "double", "ids").alias("score")
        )
        deduped_df = scores_df.groupBy("key").agg(F.max("score").alias("score"))
        joined_df = join_many_to_one(self.counts.score(corpus.texts), deduped_df, "key")
        return joined_df.select("key.doc_id", *joined_df.drop("key").columns)


def train_language_model(
    corpus: EncodedCorpus,
    shape: ModelShape | None = None,
    epochs: int = 1,
    phases: Sequence[float] = PHASES,
    max_common_words: int = MAX_COMMON_WORDS,
) -> LanguageModel:
    """Train on every text once per epoch. Rows are not deduplicated.

    An empty corpus yields an untrained model that is still a valid distribution. The weights
    depend on the input partitioning; the counts, classes and baseline do not.
    """
    shape = shape or ModelShape()
    tokens = TokenTable.learn(corpus, shape)
    weights = AttentionModel.untrained(shape, tokens.class_shares).weights
    hash_fraction = F.pmod(F.xxhash64("doc_id"), F.lit(2**20)) / 2**20
    for start, stop in list(pairwise([0, *phases])) * epochs:
        phase_df = corpus.ids.where(
            (hash_fraction >= start) & (hash_fraction < stop)
        ).select("ids")
        train_fn = partial(
            _train_partition, corpus.subwords.id_type, tokens, shape, weights
        )
        weighted_sum = sum_over_partitions(phase_df, train_fn, len(weights) + 1)
        if num_tokens := weighted_sum[-1]:
            weights = (weighted_sum[:-1] / num_tokens).astype(np.float32)
    counts = WordCounts.of(corpus.texts, max_common_words)
    return LanguageModel(counts, corpus.subwords, tokens, shape, weights)


def _train_partition(
    id_type: np.dtype,
    table: TokenTable,
    shape: ModelShape,
    weights: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> np.ndarray:
    """Train for one pass over a partition and return ``num_tokens * [*weights, 1]``."""
    model = AttentionModel(shape, weights.copy())
    optimizer = Adam(model.weights, LEARNING_RATE)
    rng = np.random.default_rng(0)
    num_tokens = 0
    for batch in batches:
        offsets, ids = unpack_ids(batch["ids"], id_type)
        inputs, targets = table.examples(ids)
        positions, loss_mask = context_windows(offsets, shape.context, shape.context)
        shuffled = rng.permutation(len(positions))
        for minibatch in np.array_split(
            shuffled, -(-len(shuffled) // WINDOWS_PER_BATCH)
        ):
            indices = positions.take(minibatch, axis=0)
            mask = loss_mask.take(minibatch, axis=0)
            optimizer.step(
                model.gradient(inputs.take(indices), targets.take(indices), mask)
            )
        num_tokens += len(ids)
    return num_tokens * np.append(model.weights.astype(np.float64), 1)


def _score_batches(
    id_type: np.dtype,
    table: TokenTable,
    shape: ModelShape,
    weights: np.ndarray,
    batches: Iterator[pa.BinaryArray],
) -> Iterator[pa.Array]:
    model = AttentionModel(shape, weights)
    for batch in batches:
        offsets, ids = unpack_ids(batch, id_type)
        log_probs = model.log_probabilities(
            *table.examples(ids), offsets
        ) + table.log_shares.take(ids)
        yield pa.array(list_sums(log_probs, offsets) / np.log(10))
