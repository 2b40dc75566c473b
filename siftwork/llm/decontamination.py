"""Detect benchmark items in a corpus, including copies with changed numbers, names and units.

Documents and items are converted to templates, with typed placeholders (slots) for those values. Sliding windows over
the templates are joined by hash. An item's matches on one diagonal (document position minus item position) form an
alignment, which counts only if its slots are consistent: a repeated value gets the same replacement throughout. Names
are detected by capitalisation, so both sides are also tokenized after case folding to match copies regardless of case.
Only native Spark expressions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from siftwork.llm.tables import filter_by_document_keys, text_key
from siftwork.operators.bounded import MAX_NARROW_ROWS, checkpoint_for_join
from siftwork.sources.storage import checkpoint

# English number words, measurement and currency units, and words usually capitalised only to start a sentence.
_NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion"
).split()
_UNITS = "mm cm m km ft feet inch inches mg g kg lb lbs oz ml l mph kph percent usd eur yen".split() + [
    unit + plural
    for unit in (
        "millimeter centimeter meter kilometer millimetre centimetre metre kilometre foot yard mile gram kilogram ton "
        "pound ounce liter litre gallon cup second minute hour day week month year degree dollar euro cent"
    ).split()
    for plural in ("", "s")
]
_SENTENCE_STARTERS = "The This That There If In On At For An And But How What Which When Where Who Why Each Find Then It".split()

_NAME_MARKER = "\x01"
_CJK_RANGES = "぀-ヿ一-鿿"
_WORD = rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]+"
_NAME_START = rf"(?=\p{{Lu}}\p{{Ll}})(?<![\p{{L}}\p{{N}}&&[^{_CJK_RANGES}]])(?!(?:{'|'.join(_SENTENCE_STARTERS)})\b)"
# A Chinese or Japanese character, a word, a name of up to three marked words, or a number.
_TOKEN = rf"[{_CJK_RANGES}]|{_WORD}|\x01{_WORD}(?: \x01{_WORD}){{0,2}}|[0-9]+(?:[.,][0-9]+)*+"
_MIN_LITERALS = 3
_BLOOM_FILTER_WORDS = 1 << 20


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for matching a benchmark item. Lengths are in tokens: words, names and numbers, but not punctuation.

    Consistent alignments must together cover ``min_coverage`` of the item, or one must cover ``passage_tokens`` tokens.
    An alignment is consistent if at least ``min_consistency`` of its slots agree with other slots of the same value;
    the tolerance allows for values that were equal by chance. Items shorter than ``min_item_tokens``, counting each
    word of a name, are inconclusive and never match. ``max_broadcast_rows`` affects performance only.
    """

    window_tokens: int = 6
    min_coverage: float = 0.7
    passage_tokens: int = 13
    min_consistency: float = 0.8
    min_item_tokens: int = 4
    max_broadcast_rows: int = MAX_NARROW_ROWS


def tokens(text: Column | str) -> Column:
    """Split text into lowercase tokens, prefixing each word of a name with a marker. Null returns an empty array."""
    marked_text = regexp_replace(coalesce(text, lit("")), _NAME_START, _NAME_MARKER)
    return regexp_extract_all(lower(marked_text), lit(_TOKEN), 0)


def _tokenize_casefolded(text: Column | str) -> Column:
    """Tokenize case-folded text, treating names as plain words. Uppercasing first folds ß to ss."""
    # Remove stray name markers between the two case conversions, or Spark would optimise the first one away.
    upper_text = replace(upper(coalesce(text, lit(""))), lit(_NAME_MARKER), lit(" "))
    return regexp_extract_all(lower(upper_text), lit(_TOKEN), 0)


def _tokenize_variants(text: Column | str) -> Column:
    """Return the tokens of the original text, plus the case-folded variant if it differs."""
    return array_distinct(array(tokens(text), _tokenize_casefolded(text)))


def canonicalize_token(token: Column) -> Column:
    """Replace a name, number or unit with its typed placeholder, leaving other tokens unchanged."""
    return (
        when(token.startswith(_NAME_MARKER), "<name>")
        .when((token < ":") | token.isin(_NUMBER_WORDS), "<number>")
        .when(token.isin(_UNITS), "<unit>")
        .otherwise(token)
    )


def _build_windows(tokenized: DataFrame, widths: Column) -> DataFrame:
    """Return one row per sliding window of each width, with its 1-based ``start``, ``values`` and template ``hash``."""
    starts = when(
        size("tokens") >= col("width"),
        sequence(lit(1), size("tokens") - col("width") + 1),
    )
    return (
        tokenized.withColumn(
            "template",
            transform("tokens", lambda token: xxhash64(canonicalize_token(token))),
        )
        .withColumn("width", explode(widths))
        .withColumn("start", explode(starts))
        .withColumn("hash", xxhash64(F.slice("template", "start", "width")))
        .withColumn("values", F.slice("tokens", "start", "width"))
        .drop("tokens", "template")
    )


def _build_benchmark_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Build windows for both token variants of every item that meets the minimum length.

    A template that is mostly slots would match any numeric table. So a window is flagged ``is_anchor`` and looked up
    by template only if it has at least two literals, or one if the item has no window with two.
    """
    eligible_items = benchmark.filter(
        size(_tokenize_casefolded("text")) >= rules.min_item_tokens
    )
    items = eligible_items.select(
        "item_id", explode(_tokenize_variants("text")).alias("tokens")
    ).distinct()
    item_key = struct(
        "item_id",
        xxhash64("tokens").alias("spelling"),
        size("tokens").alias("n_tokens"),
    )
    items = items.select(item_key.alias("item"), "tokens")
    windows = _build_windows(
        items, array(least(size("tokens"), lit(rules.window_tokens)))
    ).select(
        "hash",
        "item",
        xxhash64("values").alias("exact_hash"),
        col("start").alias("item_start"),
        transform(
            "values", lambda token: when(canonicalize_token(token) != token, token)
        ).alias("slots"),
    )
    n_literals = size(F.filter("slots", lambda slot: slot.isNull()))
    anchor_thresholds = windows.groupBy("item").agg(
        least(F.max(n_literals), lit(_MIN_LITERALS - 1)).alias("needed")
    )
    is_anchor = n_literals >= greatest("needed", lit(1))
    return (
        windows.join(anchor_thresholds, "item")
        .withColumn("is_anchor", is_anchor)
        .drop("needed")
    )


def _build_document_windows(documents: DataFrame, widths: list[int]) -> DataFrame:
    """Build windows for both token variants of every document. ``source`` holds doc_id, text_key and spelling."""
    variants = posexplode(_tokenize_variants("text")).alias("spelling", "tokens")
    tokenized = documents.withColumn("text_key", text_key()).select(
        "doc_id", "text_key", variants
    )
    return _build_windows(
        tokenized.select(
            struct("doc_id", "text_key", "spelling").alias("source"), "tokens"
        ),
        lit(widths),
    )


def _apply_bloom_filter(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Prefilter windows with a fixed-size Bloom filter built from the index. Each hash sets four bits in one word."""
    word_index = col("hash").bitwiseAND(_BLOOM_FILTER_WORDS - 1)
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in (32, 38, 44, 50)
        )
    )
    bloom_filter = index.groupBy(word_index.alias("word")).agg(
        bit_or(bitmask).alias("bits")
    )
    might_contain = (word_index == col("word")) & (
        col("bits").bitwiseAND(bitmask) == bitmask
    )
    return windows.join(broadcast(bloom_filter), might_contain, "left_semi")


def _group_by_diagonal(matches: DataFrame) -> DataFrame:
    """Group matches by source, item and diagonal, collecting ``pairs`` of (item position, slot value, document value)."""
    exploded = matches.select("*", posexplode("slots").alias("offset", "slot"))
    pair = expr("struct(item_start + offset AS place, slot, `values`[offset] AS value)")
    diagonal = (col("start") - col("item_start")).alias("diagonal")
    return exploded.groupBy("source", "item", diagonal).agg(
        collect_set(pair).alias("pairs"), bool_or("is_anchor").alias("has_anchor")
    )


def _extend_alignments(
    alignments: DataFrame,
    non_anchor_windows: DataFrame,
    documents: DataFrame,
    rules: MatchRules,
) -> DataFrame:
    """Extend anchored alignments with the ``non_anchor_windows`` whose templates match on the same diagonal."""
    anchored = alignments.filter("has_anchor").select("source", "item", "diagonal")
    candidates = anchored.join(
        checkpoint_for_join(non_anchor_windows, rules.max_broadcast_rows), "item"
    )
    candidates = candidates.withColumn(
        "start", col("diagonal") + col("item_start")
    ).drop("diagonal")
    candidate_docs = filter_by_document_keys(
        documents, candidates.select("source.*"), "left_semi", rules.max_broadcast_rows
    )
    doc_windows = _apply_bloom_filter(
        _build_document_windows(candidate_docs, [rules.window_tokens]),
        non_anchor_windows,
    )
    extensions = _group_by_diagonal(
        doc_windows.join(candidates.hint("merge"), ["source", "start", "hash"])
    )
    join_keys = ["source", "item", "diagonal"]
    joined = alignments.join(
        extensions.select(*join_keys, col("pairs").alias("added")).hint("merge"),
        join_keys,
    )
    return joined.withColumn("pairs", array_union("pairs", "added")).drop("added")


def _find_alignments(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    """Find all alignments between documents and items, in the schema returned by ``_group_by_diagonal``.

    Non-anchor windows (mostly slots) match by exact value anywhere, and by template on an anchor's diagonal.
    """
    item_windows = checkpoint(_build_benchmark_windows(benchmark, rules))
    is_non_anchor = ~col("is_anchor")
    n_windows, widths, has_non_anchors = item_windows.agg(
        count("*"), collect_set(size("slots")), bool_or(is_non_anchor)
    ).first()
    index = item_windows.withColumn(
        "hash", when(is_non_anchor, col("exact_hash")).otherwise(col("hash"))
    )
    doc_windows = _build_document_windows(
        documents, sorted(widths) or [rules.window_tokens]
    )
    if has_non_anchors:
        doc_windows = doc_windows.withColumn(
            "hash", explode(array("hash", xxhash64("values")))
        )
    if n_windows <= rules.max_broadcast_rows:
        matches = doc_windows.join(broadcast(index), "hash")
    else:
        # Spark estimates the index size from the size of the items, and would broadcast it without the hint.
        matches = _apply_bloom_filter(doc_windows, index).join(
            index.hint("merge"), "hash"
        )
    if not has_non_anchors:
        return _group_by_diagonal(matches)
    alignments = checkpoint(_group_by_diagonal(matches))
    # Keep both original and extended alignments, so a quoted passage still matches if unrelated numbers follow it.
    return alignments.unionByName(
        _extend_alignments(
            alignments, item_windows.filter(is_non_anchor), documents, rules
        )
    )


def find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per document and matched item: doc_id, text_key, item_id, ``coverage`` and ``n_changed`` slots.

    The corpus is scanned once, and again to extend alignments if any item has non-anchor windows. Only matching windows
    are shuffled or, if the benchmark is too large to broadcast, those that pass its Bloom filter. Group size is bounded
    by the token count of one item. Duplicate documents or items produce a single row.
    """
    slots = F.filter("pairs", lambda pair: pair["slot"].isNotNull())
    substitutions = array_distinct(
        transform("slots", lambda pair: array(pair["slot"], pair["value"]))
    )
    n_conflicts = size(substitutions) - size(array_distinct("slots.slot"))
    has_enough_evidence = (col("n_changed") == 0) | (
        size("pairs") - size("slots") >= _MIN_LITERALS
    )
    consistent_alignments = (
        _find_alignments(documents, benchmark, rules)
        .withColumn("slots", slots)
        .withColumn(
            "n_changed",
            size(F.filter("slots", lambda pair: pair["slot"] != pair["value"])),
        )
        .filter(
            (size("slots") - n_conflicts >= size("slots") * rules.min_consistency)
            & has_enough_evidence
        )
    )
    coverage_stats = (
        consistent_alignments.select(
            "source.*", "item", size("pairs").alias("n_aligned"), inline("pairs")
        )
        .groupBy("doc_id", "text_key", "item")
        .agg(
            (size(collect_set("place")) / col("item.n_tokens")).alias("coverage"),
            size(collect_set(when(col("slot") != col("value"), col("place")))).alias(
                "n_changed"
            ),
            F.max("n_aligned").alias("n_aligned"),
        )
    )
    matches = coverage_stats.filter(
        (col("coverage") >= rules.min_coverage)
        | (col("n_aligned") >= rules.passage_tokens)
    )
    best_match = max_by(
        struct("coverage", "n_changed"), struct("coverage", -col("n_changed"))
    ).alias("best")
    best_per_item = matches.groupBy("doc_id", "text_key", "item.item_id").agg(
        best_match
    )
    return best_per_item.select("doc_id", "text_key", "item_id", "best.*")


def build_contamination_report(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per row of ``documents``: doc_id, ``contaminated``, ``n_items``, the highest item ``coverage``, and
    whether any item was ``reparameterised``.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Ids may be null or duplicated.
    """
    matches = find_benchmark_matches(documents, benchmark, rules)
    match_stats = matches.groupBy(struct("doc_id", "text_key").alias("key")).agg(
        count("*").alias("n_items"),
        F.max("coverage").alias("coverage"),
        F.max("n_changed").alias("n_changed"),
    )
    doc_keys = documents.select(
        struct("doc_id", text_key().alias("text_key")).alias("key")
    )
    return doc_keys.join(match_stats, "key", "left").select(
        "key.doc_id",
        isnotnull("n_items").alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("coverage", lit(0.0)).alias("coverage"),
        coalesce(col("n_changed") > 0, lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the rows that ``build_contamination_report`` flags as contaminated, preserving all columns."""
    return filter_by_document_keys(
        documents,
        find_benchmark_matches(documents, benchmark, rules),
        "left_anti",
        rules.max_broadcast_rows,
    )
