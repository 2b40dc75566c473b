"""PII detection by weak supervision, using only native Spark expressions.

Regular expressions generate candidate spans, and regex, gazetteer and context labelers vote on them. A single pass
counts the vote patterns across the corpus. From those counts, expectation-maximisation estimates each labeler's
reliability, and the resulting soft labels train a span classifier that also uses context features. The classifier
is applied as a column expression, so text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    exp,
    inline,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from siftwork.llm.pii_labelers import PII_KINDS, PiiKind
from siftwork.llm.spans import (
    find_matches,
    sort_and_prune_spans,
    let,
    redact_spans,
    span,
)
from siftwork.llm.weak_supervision import (
    LabelModel,
    estimate_reliabilities,
    fit_logistic,
)

# Context features that the classifier uses in addition to the votes, as (match field, regex) pairs.
_FEATURES = (
    ("before", r"[\w/=]\z"),
    ("before", r"(?:\A|\n|[.!?] )\z"),
    ("before", r": ?\z"),
    ("after", r"\A[\w/=]"),
    ("after", r"\A(?:[,.;)\n]|\z)"),
)
_INITIAL_CLASS_PRIOR = 0.3


def _find_candidate_spans(text: Column, rank: int, kind: PiiKind) -> Column:
    def build_candidate(match: Column) -> Column:
        votes = [labeler.fires(match) for labeler in kind.labelers]
        return struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            lit(rank).alias("rank"),
            (kind.is_certain(match["value"]) if kind.is_certain else lit(False)).alias(
                "certain"
            ),
            array(
                *votes, *(match[field].rlike(pattern) for field, pattern in _FEATURES)
            ).alias("signals"),
        )

    return transform(find_matches(text, kind.pattern), build_candidate)


def _candidates(text: Column | str, kinds: Sequence[PiiKind]) -> Column:
    """Return candidate spans of all kinds, each with its kind's ``rank`` and its ``signals`` (votes, then features)."""
    text = coalesce(text, lit(""))
    triggers = list(dict.fromkeys(kind.trigger for kind in kinds))

    def match_triggered_kinds(trigger_flags: Column) -> Column:
        conditions = (trigger_flags[triggers.index(kind.trigger)] for kind in kinds)
        spans_by_kind = (
            _find_candidate_spans(text, rank, kind) for rank, kind in enumerate(kinds)
        )
        return concat(
            *(when(*case).otherwise(array()) for case in zip(conditions, spans_by_kind))
        )

    return let(array(*map(text.rlike, triggers)), match_triggered_kinds)


def _fit_kind(
    kind: PiiKind, signal_counts: list[Row]
) -> tuple[LabelModel, list[float]]:
    n_votes = len(kind.labelers)
    signals = np.array([row.signals for row in signal_counts], float).reshape(
        -1, n_votes + len(_FEATURES)
    )
    counts = np.array([row["count"] for row in signal_counts])
    certain = np.array([row.certain for row in signal_counts], bool)
    votes = signals[:, :n_votes]
    # Anchor the two classes: label certain spans as positive and spans with no supporting vote as negative.
    unsupported = votes @ np.array([labeler.supports for labeler in kind.labelers]) == 0
    known_labels = np.select([certain, unsupported], [1.0, 0.0], np.nan)
    initial_model = LabelModel(
        _INITIAL_CLASS_PRIOR,
        *np.array(
            [(labeler.recall, labeler.false_rate) for labeler in kind.labelers]
        ).T,
    )
    model = estimate_reliabilities(initial_model, votes, counts, known_labels)
    initial_weights = np.append(model.weights(), np.zeros(len(_FEATURES)))
    return (
        model,
        fit_logistic(
            signals, model.labels(votes, known_labels), counts, initial_weights
        ).tolist(),
    )


@dataclass(frozen=True)
class PiiModel:
    """Labeler reliabilities and span classifier parameters (intercept and weights) for each PII kind."""

    kinds: Sequence[PiiKind]
    reliabilities: Sequence[LabelModel]
    classifiers: Sequence[list[float]]

    @classmethod
    def fit(
        cls, documents: DataFrame, kinds: Sequence[PiiKind] = PII_KINDS
    ) -> PiiModel:
        """Fit the model on the ``text`` of all documents, without labels. Empty input keeps the initial estimates."""
        candidates = documents.select(inline(_candidates("text", kinds)))
        signal_counts = sorted(
            candidates.groupBy("rank", "certain", "signals").count().collect()
        )
        models = (
            _fit_kind(kind, [row for row in signal_counts if row.rank == rank])
            for rank, kind in enumerate(kinds)
        )
        return cls(kinds, *zip(*models))

    def spans(self, text: Column | str, min_score: float = 0.5) -> Column:
        """Return all PII spans in a text, sorted by start: ``start``, ``end``, ``kind``, ``certain`` and ``score``.

        Spans marked ``certain`` are always kept, and those of different kinds may overlap. The classifier adds spans
        whose probability exceeds ``min_score``. A span that fails its kind's ``is_certain`` check, such as a mistyped
        card number, gets a kind such as "possible_card". Null and empty texts have no spans.
        """
        intercepts = lit([weights[0] for weights in self.classifiers])
        coefficients = array(*(lit(weights[1:]) for weights in self.classifiers))
        kind_names = lit([kind.name for kind in self.kinds])
        uncertain_names = lit(
            [
                f"possible_{kind.name}" if kind.is_certain else kind.name
                for kind in self.kinds
            ]
        )

        def score_candidate(candidate: Column) -> Column:
            rank = candidate["rank"]
            certain = candidate["certain"]
            terms = zip_with(
                candidate["signals"],
                coefficients[rank],
                lambda signal, weight: signal.cast("int") * weight,
            )
            log_odds = aggregate(terms, intercepts[rank], lambda acc, term: acc + term)
            kind = when(certain, kind_names[rank]).otherwise(uncertain_names[rank])
            return span(candidate, rank, kind, certain, 1 / (1 + exp(-log_odds)))

        scored_spans = transform(_candidates(text, self.kinds), score_candidate)
        return sort_and_prune_spans(
            F.filter(scored_spans, lambda s: s["certain"] | (s["score"] > min_score))
        )

    def redact(self, documents: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Replace each PII span in ``text`` with its kind, preserving all rows and columns. Null text stays null."""
        return documents.withColumn(
            "text", redact_spans(col("text"), self.spans("text", min_score))
        )
