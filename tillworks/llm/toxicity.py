"""Toxicity classification with multiple-instance learning.

Labels are per document, but toxicity occurs in sentences. A logistic model scores each sentence,
and noisy-or pooling combines the scores: a document is toxic unless all its sentences are clean.
Training through the pooling teaches the model to identify the sentences that explain the labels.

A sentence's features are its words and their byte prefixes, which approximate stems. Weights are
non-negative, so benign text cannot offset toxic text. A sentence with no weighted features scores
exactly 0, so benign text cannot accumulate into a toxic score either. A leak term, shared by all
documents, accounts for toxic labels that no sentence explains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    length,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from tillworks.llm import text
from tillworks.llm.steps import stored, encode_utf8

# Stem lengths. A stem is extracted only if at least SUFFIX_BYTES of the word remain after it.
STEM_BYTES = (4, 6)
SUFFIX_BYTES = 2
MAX_SENTENCE_WORDS = 64

_SENTENCE_END_TABLE = bytes(character in b".!?\n" for character in range(256))
_PREFILTER_BITS = 20
# Intercept of the sentence-level logistic model, in log-odds.
_BIAS = -3.0
# Critical value of the G-test at the 5% significance level.
_CHI_SQUARED_THRESHOLD = 3.84


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Training uses a sample of distinct, untruncated texts, capped per label by `max_documents` and
    `max_bytes`. A feature qualifies if it is significantly more frequent in toxic texts, by a
    factor of at least two. The top `max_features` are fitted with an L1 penalty of `sparsity`.
    """

    max_documents: int = 20_000
    max_bytes: int = 24 << 20
    max_features: int = 20_000
    sparsity: float = 0.5
    steps: int = 400


class _SentenceBatch(NamedTuple):
    """The document index and first and last word index of each sentence, plus the block's words."""

    owners: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    words: text.WordSpans


class _Vocabulary:
    """Lookup of sorted 64-bit feature hashes. A prefilter avoids most binary searches."""

    def __init__(self, features: np.ndarray):
        self._features = features
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[features >> (64 - _PREFILTER_BITS)] = True

    def find(
        self, block: text.TextBlock, sentences: _SentenceBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and feature index of each feature occurrence."""
        hashes = _features(block, sentences.words)
        kind_idx, word_idx = np.nonzero(self._sieve[hashes >> (64 - _PREFILTER_BITS)])
        hashes = hashes[kind_idx, word_idx]
        feature_idx = np.searchsorted(self._features, hashes, "right") - 1
        is_match = self._features[feature_idx] == hashes
        return (
            np.searchsorted(sentences.lasts, word_idx[is_match]),
            feature_idx[is_match],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-or model: sorted `features`, their `weights`, and the `leak` term.

    Probabilities are represented as hazards, -log(P(clean)), so that they are additive.
    """

    features: np.ndarray
    weights: np.ndarray
    leak: float

    def score(self, texts: Column | str) -> Column:
        """Return the probability that each text is toxic, or 0 if it is null or has no words."""

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = _Vocabulary(self.features)
            for batch in batches:
                scores = np.zeros(len(batch))
                for block, sentences in _read(batch):
                    hazards = self._hazards(vocabulary, block, sentences)
                    hazards += self.leak * text.is_run_start(sentences.owners)
                    scores[block.rows] = _hazard_to_probability(
                        np.bincount(sentences.owners, hazards, len(block))
                    )
                yield pa.array(scores)

        return toxicity(encode_utf8(texts))

    def offending_sentences(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Find the sentences in `docs` (doc_id, text) that individually score at least `threshold`.

        Returns doc_id, the zero-based sentence `number`, the lowercased `sentence`, and `score`.
        """

        def score_sentences(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocabulary = _Vocabulary(self.features)
            for batch in batches:
                for block, sentences in _read(batch["text"]):
                    scores = _hazard_to_probability(
                        self._hazards(vocabulary, block, sentences)
                    )
                    flagged = np.flatnonzero(scores >= threshold)
                    doc_idx, (starts, lengths, _) = (
                        sentences.owners[flagged],
                        sentences.words,
                    )
                    ends = (starts + lengths)[sentences.lasts[flagged]]
                    starts = starts[sentences.firsts[flagged]]
                    excerpts = [
                        block.raw[start:end] for start, end in zip(starts, ends)
                    ]
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][block.rows].take(doc_idx),
                            "number": flagged
                            - np.searchsorted(sentences.owners, doc_idx),
                            "sentence": pa.array(excerpts, pa.string()),
                            "score": scores[flagged],
                        }
                    )

        texts = docs.select(
            col("doc_id").cast("long"), encode_utf8("text").alias("text")
        )
        schema = "doc_id long, number long, sentence string, score double"
        return texts.mapInArrow(score_sentences, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet to a new directory. The null-feature row stores the leak."""
        features = pa.array([*self.features.tolist(), None], pa.int64())
        table = pa.table(
            {"feature": features, "weight": np.append(self.weights, self.leak)}
        )
        spark.createDataFrame(table).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        table = spark.read.parquet(path).toArrow().sort_by("feature")
        weights = table["weight"].to_numpy()
        return cls(
            table["feature"].drop_null().to_numpy(), weights[:-1], float(weights[-1])
        )

    def _hazards(
        self, vocabulary: _Vocabulary, block: text.TextBlock, sentences: _SentenceBatch
    ) -> np.ndarray:
        sentence_idx, feature_idx = vocabulary.find(block, sentences)
        return _cumulative_hazard(
            np.bincount(sentence_idx, self.weights[feature_idx], len(sentences.owners))
        )


def fit_toxicity(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a sentence-level model on `labelled_docs` (text, toxic), which is scanned twice.

    Rows with a label other than 0 or 1 and texts without words are not learned from. Texts are
    deduplicated per label. If there are no toxic texts, as in an empty table, all scores are 0.
    Other columns are ignored.
    """
    sample, class_weights, class_sizes = _sample_by_label(labelled_docs, config)
    features = _select_features(sample, class_sizes, config.max_features)
    weights, leak = _maximise_likelihood(
        _build_feature_bags(sample, features), class_weights, features, config
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], leak)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose text scores below `threshold`, with all columns. Null texts are kept."""
    return docs.filter(model.score("text") < threshold)


def _read(texts: pa.Array) -> Iterator[tuple[text.TextBlock, _SentenceBatch]]:
    for block in text.iter_blocks(
        map(text.lower_case, text.values(texts)), text.PUNCTUATION_FOLDING
    ):
        words = block.words()
        ends = np.flatnonzero(
            np.frombuffer(block.raw.translate(_SENTENCE_END_TABLE), bool)
        )
        is_boundary = np.zeros(len(words.starts) + 1, bool)
        is_boundary[
            np.searchsorted(words.starts, np.concatenate((block.starts, ends)))
        ] = True
        is_boundary[-1] = True
        bounds = np.flatnonzero(is_boundary)
        n_chunks = -(-np.diff(bounds) // MAX_SENTENCE_WORDS)
        first_idx = (
            np.repeat(bounds[:-1], n_chunks)
            + text.positions_within_runs(n_chunks) * MAX_SENTENCE_WORDS
        )
        last_idx = np.append(first_idx, len(words.starts))[1:] - 1
        yield block, _SentenceBatch(words.owners[first_idx], first_idx, last_idx, words)


def _features(block: text.TextBlock, words: text.WordSpans) -> np.ndarray:
    """Return feature hashes, one column per word: the full word, then its stems (0 if absent)."""
    word_hashes = block.hashes(words.starts, words.lengths)
    prefixes = block.octets[words.starts]
    max_stem = words.lengths - SUFFIX_BYTES
    stem_hashes = (
        (prefixes & np.uint64((1 << 8 * size) - 1))
        * (max_stem >= size)
        * text.ODD_MULTIPLIER
        for size in STEM_BYTES
    )
    return np.stack([word_hashes, *stem_hashes]).view(np.int64)


def _sample_by_label(
    labelled_docs: DataFrame, config: TrainingConfig
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Return a stratified sample, weights that restore the class ratio, and sampled class sizes."""
    docs = labelled_docs.select(
        col("toxic").try_cast("int"), encode_utf8("text").alias("text")
    )
    docs = docs.withColumns({"draw": _text_hash_fraction(), "size": length("text")})
    docs = docs.filter(col("toxic").isin(0, 1) & (col("size") <= config.max_bytes))
    sizes = stored(docs.drop("text").distinct())
    totals = np.array(
        sizes.agg(*(count_if(col("toxic") == label) for label in (0, 1))).first()
    )

    is_sampled = lit(False)
    counts = np.zeros(2, int)
    for label, total in enumerate(totals.tolist()):
        has_label = col("toxic") == label
        candidates = sizes.filter(
            has_label & (col("draw") * total <= 2 * config.max_documents)
        )
        ranked = candidates.orderBy("draw").limit(config.max_documents).toArrow()
        counts[label] = np.sum(np.cumsum(ranked["size"].to_numpy()) <= config.max_bytes)
        if counts[label]:
            is_sampled |= has_label & (
                col("draw") <= ranked["draw"][counts[label] - 1].as_py()
            )
    weights = np.maximum(totals, 1) / np.maximum(counts, 1)
    return (
        stored(docs.filter(is_sampled).drop("size").distinct()),
        weights / weights[1],
        counts,
    )


def _text_hash_fraction() -> Column:
    """Hash the text to a deterministic pseudo-random number in [0, 1)."""
    return pmod(xxhash64("text"), 1 << 53) / (1 << 53)


def _select_features(
    sample: DataFrame, class_sizes: np.ndarray, limit: int
) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["toxic"].to_numpy()
            for block, sentences in _read(batch["text"]):
                hashes = _features(block, sentences.words).T.ravel()
                order = np.argsort(hashes, kind="stable")
                hashes = hashes[order]
                doc_idx = sentences.words.owners[order // (1 + len(STEM_BYTES))]
                is_first = (text.is_run_start(hashes) | text.is_run_start(doc_idx)) & (
                    hashes != 0
                )
                hashes, toxic = hashes[is_first], labels[block.rows][
                    doc_idx[is_first]
                ].astype(np.int64)
                starts = np.flatnonzero(text.is_run_start(hashes))
                counts = (
                    np.add.reduceat(flags, starts) for flags in (1 - toxic, toxic)
                )
                yield pa.record_batch(
                    [hashes[starts], *counts], ["feature", "clean", "toxic"]
                )

    n_clean, n_toxic = (float(max(size, 1)) for size in class_sizes)
    clean, toxic = col("clean"), col("toxic")
    rate = (clean + toxic) / (n_clean + n_toxic)
    cells = [(toxic, n_toxic * rate), (clean, n_clean * rate)]
    cells += [
        (n_toxic - toxic, n_toxic * (1 - rate)),
        (n_clean - clean, n_clean * (1 - rate)),
    ]
    g_test = 2 * sum(
        when(n > 0, n * log(n / expected)).otherwise(0) for n, expected in cells
    )
    top_features = (
        sample.mapInArrow(count_doc_frequencies, "feature long, clean long, toxic long")
        .groupBy("feature")
        .agg(F.sum(clean).alias("clean"), F.sum(toxic).alias("toxic"))
        .filter(
            (toxic / n_toxic >= 2 * clean / n_clean)
            & (g_test >= _CHI_SQUARED_THRESHOLD)
        )
        .orderBy(g_test.desc(), "feature")
        .limit(limit)
    )
    return np.sort(np.array([row.feature for row in top_features.collect()], np.int64))


def _build_feature_bags(sample: DataFrame, features: np.ndarray) -> pa.Table:
    """Collect the label, sentence count and feature occurrences of each sampled text."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _Vocabulary(features)
        for batch in batches:
            for block, sentences in _read(batch["text"]):
                sentence_idx, feature_idx = vocabulary.find(block, sentences)
                order = np.argsort(sentence_idx, kind="stable")
                doc_idx = sentences.owners[sentence_idx[order]]
                offsets = np.searchsorted(doc_idx, np.arange(len(block) + 1))
                is_start = text.is_run_start(sentence_idx[order])
                yield pa.record_batch(
                    {
                        "toxic": batch["toxic"][block.rows],
                        "draw": batch["draw"][block.rows],
                        "n_sentences": np.bincount(
                            sentences.owners, minlength=len(block)
                        ),
                        "features": pa.ListArray.from_arrays(
                            offsets, np.int32(feature_idx[order])
                        ),
                        "opens_sentence": pa.ListArray.from_arrays(offsets, is_start),
                    }
                )

    feature_ddl = "features array<int>, opens_sentence array<boolean>"
    bags = sample.mapInArrow(
        extract_features, f"toxic int, draw double, n_sentences long, {feature_ddl}"
    )
    sort_keys = [("draw", "ascending"), ("toxic", "ascending")]
    return bags.filter(col("n_sentences") > 0).toArrow().sort_by(sort_keys)


def _maximise_likelihood(
    bags: pa.Table,
    class_weights: np.ndarray,
    features: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit the weights and leak term with projected Adam on the labels' noisy-or likelihood."""
    toxic = bags["toxic"].to_numpy()
    occurrences = bags["features"].combine_chunks()
    feature_idx = occurrences.flatten().to_numpy().astype(np.int64)
    is_start = (
        bags["opens_sentence"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    )
    sentence_idx = np.cumsum(is_start) - 1
    bag_idx = occurrences.value_parent_indices().to_numpy()[is_start]

    # The last parameter is log(leak).
    params = np.append(np.zeros(len(features)), -5.0)
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    for step in range(config.steps):
        evidence = np.bincount(sentence_idx, params[feature_idx], len(bag_idx))
        leak = np.exp(params[-1])
        hazard = np.minimum(
            leak + np.bincount(bag_idx, _cumulative_hazard(evidence), len(toxic)), 50
        )
        bag_grad = class_weights[toxic] * np.where(toxic, -1 / np.expm1(hazard), 1)
        sentence_grad = bag_grad[bag_idx] / (1 + np.exp(-_BIAS - evidence))
        weight_grad = (
            np.bincount(feature_idx, sentence_grad[sentence_idx], len(features))
            + config.sparsity
        )
        gradient = np.append(weight_grad, bag_grad.sum() * leak)
        moment1 = 0.8 * moment1 + 0.2 * gradient
        moment2 = 0.9 * moment2 + 0.1 * gradient**2
        params -= 0.3 * (1 - step / config.steps) * moment1 / (np.sqrt(moment2) + 1)
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(np.exp(params[-1])) * bool(toxic.any())


def _cumulative_hazard(evidence: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, _BIAS + evidence) - np.logaddexp(0, _BIAS)


def _hazard_to_probability(hazard: np.ndarray) -> np.ndarray:
    return 1 - np.exp(-hazard)
