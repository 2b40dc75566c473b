"""Secret detection with regex rules and two character-level Markov models, using only native Spark expressions.

One chain models random strings and the other ordinary identifiers. A long token is reported if it is much more likely
under the first, which distinguishes keys from long identifiers where entropy alone cannot.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    get,
    initcap,
    instr,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    repeat,
    replace,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    translate,
    try_divide,
    unhex,
    upper,
    xxhash64,
)

from siftwork.llm.samples import sample_texts
from siftwork.llm.spans import (
    find_matches,
    sort_and_prune_spans,
    let,
    redact_spans,
    span,
)

_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
# Rules whose matches are always reported: (kind, pattern, capture group of the secret, minimum secret length).
FIXED_RULES = (
    ("assign", _ASSIGNMENT, 1, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]{16,}", 0, 16),
)
_TOKEN = "[A-Za-z0-9+/_-]{16,}={0,2}"

# Each of these characters has its own state. State 0 represents the start of a token and any other character.
_CHARACTERS = string.ascii_letters + string.digits + "+/_-.="
_NUM_STATES = len(_CHARACTERS) + 1
# Fraction of identifier transitions that look random, e.g. in abbreviations. Caps the score of a single transition.
_TRANSITION_SMOOTHING = 0.03
# Common source code words, used alongside corpus words to generate synthetic identifiers.
_CODE_WORDS = (
    "abstract access account action adapter add address api application argument array async attribute auth backup "
    "base batch binary block body buffer build byte cache callback change check class client close code column "
    "command config connection content context controller copy count create current data debug default delete "
    "directory document download element empty enable entry error event exception execute export factory field file "
    "filter find flag format frame function get global graph group handler hash header helper http image index "
    "input instance interface item java job json key layout length level library limit link list load local lock "
    "log manager map max memory message method mock model module name network node null number object offset open "
    "option output package page parse password path policy pool port process project property provider proxy "
    "public query queue read record request resource response result row schema search security server service "
    "session set size source start state stream string switch sync system table task test text thread time token "
    "type update url user util validate value version view width window with worker wrapper write xml zone"
).split()


def _steps(token: Column) -> Column:
    """Return a token's state transitions, each encoded as ``previous_state * _NUM_STATES + next_state``."""

    def encode_transitions(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * _NUM_STATES + state,
        )

    return let(
        transform(split(token, ""), lambda char: instr(lit(_CHARACTERS), char)),
        encode_transitions,
    )


def _choose_by_hash(options: Column, *seed: Column | str) -> Column:
    return options[pmod(F.hash(*seed), size(options))]


def _generate_random_key(seed: Column) -> Column:
    """Generate a synthetic key in one of several common encodings."""
    digest = sha2(seed.cast("string"), 256)
    base64 = F.base64(unhex(digest))
    base62 = translate(base64, "+/=", "")
    encodings = (
        digest,
        base64,
        translate(base64, "+/=", "-_"),
        base62,
        upper(base62),
        lower(base62),
    )
    return _choose_by_hash(array(*encodings), seed)


def _generate_identifier(words: Column) -> Column:
    """Join lowercase words using a common naming convention, occasionally adding a numeric suffix."""
    phrase = array_join(words, " ")
    cased = _choose_by_hash(
        array(phrase, phrase, initcap(phrase), initcap(phrase), upper(phrase)), phrase
    )
    number = concat(lit(" "), pmod(xxhash64(phrase), lit(100_000)).cast("string"))
    suffix = _choose_by_hash(array(number, *[lit("")] * 7), lit("suffix"), phrase)
    return replace(
        concat(cased, suffix),
        lit(" "),
        _choose_by_hash(lit(["", "", "", *"__-/."]), lit("gap"), phrase),
    )


def build_training_samples(
    documents: DataFrame, n_generated: int = 30_000, n_texts: int = 300
) -> DataFrame:
    """Build training rows of ``token`` and ``is_random`` for an unlabelled corpus.

    Positive samples are ``n_generated`` encoded digests. Negative samples are ``n_generated`` identifiers built from
    code words, a tenth as many each of number groups and repeated-character strings, and identifiers built from the
    plain words of at most ``n_texts`` full texts, which adapt the model to the corpus's languages.
    """
    seeds = documents.sparkSession.range(n_generated)
    code_words = split(lit(" ".join(_CODE_WORDS)), " ")
    code_phrases = seeds.select(
        array(*(_choose_by_hash(code_words, "id", lit(i)) for i in range(3))).alias(
            "words"
        )
    )
    seed_subset = documents.sparkSession.range(n_generated // 10)
    number_groups = seed_subset.select(
        array(
            *(
                pmod(F.hash("id", lit(n)), lit(n)).cast("string")
                for n in (3000, 60, 100)
            )
        )
    )
    repeated_chars = seed_subset.select(
        repeat(_choose_by_hash(split(lit(_CHARACTERS), ""), "id"), 16)
    )
    plain_words = regexp_extract_all(
        lower("text"), lit(r"(?<![\w+/=-])[a-z]{1,30}(?![\w+/=-])"), 0
    )
    texts = sample_texts(
        documents.select(lit("ordinary").alias("label"), "text").dropna(), n_texts
    )
    corpus_phrases = (
        texts.select(plain_words.alias("plain"))
        .withColumn("start", explode(sequence(lit(0), size("plain"), lit(3))))
        .select(F.slice("plain", col("start") + 1, 3))
    )
    negatives = (
        code_phrases.union(number_groups)
        .union(corpus_phrases)
        .distinct()
        .select(_generate_identifier(col("words")))
        .union(repeated_chars)
    )
    positives = seeds.select(_generate_random_key(col("id")), lit(True))
    return negatives.select("*", lit(False)).union(positives).toDF("token", "is_random")


@dataclass(frozen=True)
class SecretModel:
    """Secret detector that stores each transition's log-likelihood ratio of random strings to identifiers."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> SecretModel:
        """Fit the model by counting transitions in rows of ``token`` and ``is_random``, ignoring rows with nulls."""
        steps = samples.select(
            "is_random", explode(_steps(col("token"))).alias("step")
        ).dropna()
        counts = Counter(
            {
                (label, step): n
                for label, step, n in steps.groupBy("is_random", "step")
                .count()
                .collect()
            }
        )
        outgoing_counts = Counter()
        for (label, step), n in counts.items():
            outgoing_counts[label, step // _NUM_STATES] += n

        def compute_log_ratio(step: int) -> float:
            p_random = (counts[True, step] + 1 / _NUM_STATES) / (
                outgoing_counts[True, step // _NUM_STATES] + 1
            )
            p_identifier = (counts[False, step] + p_random) / (
                outgoing_counts[False, step // _NUM_STATES] + 1
            )
            return -math.log(
                _TRANSITION_SMOOTHING
                + (1 - _TRANSITION_SMOOTHING) * p_identifier / p_random
            )

        return cls(tuple(map(compute_log_ratio, range(_NUM_STATES**2))))

    def randomness(self, token: Column) -> Column:
        """Return a token's mean log-likelihood ratio per character. Positive values favour the random-string model."""
        ratios = split(
            lit(" ".join(f"{ratio:.2f}" for ratio in self.log_ratios)), " "
        ).cast("array<double>")
        return try_divide(
            aggregate(_steps(token), lit(0.0), lambda acc, i: acc + ratios[i]),
            length(token),
        )

    def spans(self, text: Column | str, min_randomness: float = 0.6) -> Column:
        """Find a text's secret spans, sorted by start: ``start``, ``end``, ``kind``, ``certain`` and ``score``.

        Spans from ``FIXED_RULES`` are marked certain and may overlap. The models add spans of kind "random": tokens of
        at least 16 characters whose ``randomness`` exceeds ``min_randomness``. All spans use ``randomness`` as their
        score. Null and empty texts have no spans.
        """
        text = coalesce(text, lit(""))
        rules = (*FIXED_RULES, ("random", _TOKEN, 0, 16))

        def find_candidates(
            rank: int, pattern: str, group: int, min_length: int
        ) -> Column:
            def build_candidate(match: Column) -> Column:
                secret = regexp_extract(match["value"], pattern, group)
                return struct(
                    match.alias("match"),
                    lit(rank).alias("rank"),
                    secret.alias("secret"),
                )

            candidates = transform(find_matches(text, pattern), build_candidate)
            return F.filter(
                candidates, lambda candidate: length(candidate["secret"]) >= min_length
            )

        def score_candidate(candidate: Column) -> Column:
            kind = lit([name for name, *_ in rules])[candidate["rank"]]
            return span(
                candidate["match"],
                candidate["rank"],
                kind,
                candidate["rank"] < len(FIXED_RULES),
                self.randomness(candidate["secret"]),
            )

        scored_spans = transform(
            concat(
                *(find_candidates(rank, *rule[1:]) for rank, rule in enumerate(rules))
            ),
            score_candidate,
        )
        return sort_and_prune_spans(
            F.filter(
                scored_spans, lambda s: s["certain"] | (s["score"] > min_randomness)
            )
        )

    def redact(self, documents: DataFrame, min_randomness: float = 0.6) -> DataFrame:
        """Replace each secret span in ``text`` with its kind, keeping all rows and columns. Null texts stay null."""
        return documents.withColumn(
            "text", redact_spans(col("text"), self.spans("text", min_randomness))
        )
