"""PII detection with weak supervision, using only DataFrame functions.

Broad regexes extract candidate spans. Format, gazetteer, context and boundary labelers vote on each
candidate. Expectation-maximisation estimates each labeler's reliability from their agreement, and
the resulting soft labels train the final span classifier. Text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    contains,
    create_map,
    exp,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tillworks.llm import weak_supervision
from tillworks.llm.arrays import let, prefix_sums
from tillworks.llm.pii_labelers import KINDS, LABELERS, SHAPES, PiiKind, shape_features
from tillworks.llm.steps import stored

CONTEXT_CHARACTERS = 40


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic regression on a candidate's kind, votes and shape, plus labeler reliabilities."""

    reliabilities: dict[str, float]
    biases: dict[str, float]
    weights: tuple[float, ...]

    def chance(self, candidate: Column) -> Column:
        biases = create_map(
            *(lit(item) for entry in self.biases.items() for item in entry)
        )
        weights = array(*map(lit, self.weights))
        terms = zip_with(
            candidate["evidence"], weights, lambda feature, weight: feature * weight
        )
        logit = aggregate(
            terms, biases[candidate["kind"]], lambda acc, term: acc + term
        )
        return 1 / (1 + exp(-logit))

    def accept(self, candidates: Column, threshold: float = 0.5) -> Column:
        """Filter the output of `candidate_spans` to PII spans (kind, start, end, strict, chance)."""

        def is_pii(candidate: Column) -> Column:
            return coalesce(candidate["ruling"], self.chance(candidate) >= threshold)

        def to_span(candidate: Column) -> Column:
            return struct(
                *(candidate[name].alias(name) for name in ("kind", "start", "end")),
                candidate["ruling"].isNotNull().alias("strict"),
                self.chance(candidate).alias("chance"),
            )

        return transform(F.filter(candidates, is_pii), to_span)


def find_personal_data(
    docs: DataFrame,
    kinds: Sequence[PiiKind] = KINDS,
    prior: float = 0.3,
    threshold: float = 0.5,
) -> DataFrame:
    """Return doc_id and the detected PII `spans` for each row of `docs` (doc_id, text).

    Each span has a kind, start and exclusive end offsets in code points, whether a `strict` rule
    matched it, and the predicted probability (`chance`). Spans are ordered by `kinds`, then by
    start; spans of different kinds may overlap. Well-formed matches of strict kinds are always
    kept. Candidates of other kinds are kept if the classifier, fitted on the candidates of all
    `docs`, scores them at or above `threshold`.

    Null and empty texts have no spans. Rows are processed separately, even with null or duplicate
    ids. Empty input produces no rows. Other columns are ignored.
    """
    candidates_df = stored(
        docs.select("doc_id", candidate_spans("text", kinds).alias("candidates"))
    )
    classifier = fit_span_classifier(candidates_df, kinds, prior)
    spans = classifier.accept(col("candidates"), threshold)
    return candidates_df.select("doc_id", spans.alias("spans"))


def candidate_spans(text: Column | str, kinds: Sequence[PiiKind] = KINDS) -> Column:
    """Extract all candidate spans from `text` as (kind, start, end, ruling, evidence).

    `ruling` is the validation result for strict kinds and null otherwise. `evidence` is the feature
    vector: labeler votes followed by shape features.
    """
    return let(
        coalesce(text, lit("")),
        lambda full_text: concat(
            *(_extract_candidates(full_text, kind) for kind in kinds)
        ),
    )


def fit_span_classifier(
    candidates_df: DataFrame, kinds: Sequence[PiiKind] = KINDS, prior: float = 0.3
) -> SpanClassifier:
    """Fit on the `candidates` column. `prior` is the PII probability when all labelers abstain.

    Only one count per kind and feature vector is collected to the driver: at most 1,296 per kind.
    """
    pattern_counts = (
        candidates_df.select(inline("candidates")).groupBy("kind", "evidence").count()
    )
    patterns = sorted(pattern_counts.collect())
    kind_names = [kind.name for kind in kinds]
    n_features = len(LABELERS) + len(SHAPES)
    counts = np.array([pattern["count"] for pattern in patterns], float)
    features = np.array([pattern.evidence for pattern in patterns], float).reshape(
        -1, n_features
    )
    kind_one_hot = np.eye(len(kind_names))[
        [kind_names.index(pattern.kind) for pattern in patterns]
    ]

    votes = features[:, : len(LABELERS)]
    reliabilities = weak_supervision.estimate_reliabilities(votes, counts, prior)
    soft_labels = weak_supervision.posterior(votes, reliabilities, prior)
    offset = weak_supervision.log_odds(prior)
    weights = weak_supervision.fit_logistic(
        np.hstack((features, kind_one_hot)), soft_labels, counts, offset
    )
    return SpanClassifier(
        reliabilities=dict(zip(LABELERS, reliabilities.tolist())),
        biases=dict(zip(kind_names, (offset + weights[n_features:]).tolist())),
        weights=tuple(weights[:n_features].tolist()),
    )


def _extract_candidates(text: Column, kind: PiiKind) -> Column:
    """Extract the candidate spans of one PII kind.

    Spark does not return match offsets, so they are computed from cumulative match and gap lengths.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        lengths = transform(matches, lambda value, i: length(gaps[i]) + length(value))
        return let(
            prefix_sums(lengths),
            lambda ends: transform(
                matches,
                lambda value, i: build_candidate(
                    value, ends[i + 1], gaps[i], gaps[i + 1]
                ),
            ),
        )

    def build_candidate(
        value: Column, end: Column, before: Column, after: Column
    ) -> Column:
        context_size = lit(CONTEXT_CHARACTERS)
        after = left(after, context_size)
        votes = let(
            right(before, context_size),
            lambda left_context: kind.votes(value, left_context, after),
        )
        strict_result = (
            kind.well_formed(value) if kind.strict else lit(None).cast("boolean")
        )
        return struct(
            lit(kind.name).alias("kind"),
            (end - length(value)).alias("start"),
            end.alias("end"),
            strict_result.alias("ruling"),
            concat(votes, shape_features(value)).alias("evidence"),
        )

    search_text = when(contains(text, lit(kind.marker)), text).otherwise("")
    return let(
        regexp_extract_all(search_text, lit(kind.pattern), 0),
        lambda matches: let(
            when(size(matches) > 0, split(text, kind.pattern)),
            lambda gaps: locate_matches(matches, gaps),
        ),
    )
