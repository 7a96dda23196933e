"""Detect PII using fixed rules and context patterns bootstrapped from the corpus.

A *mention* is any string that looks like an identifier, and its *patterns* are the preceding
unigram and bigram. Mentions that match a rule are the seeds. Confidence is propagated iteratively
over the bipartite graph of patterns and identifiers: a pattern is scored from the identifiers that
follow it, and an unknown identifier from its patterns. For example, "me on", learned from
international phone numbers, finds local ones, which may then yield the pattern "phone number".

This module uses only built-in Spark functions, so it runs entirely in the JVM.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.llm.pii_rules import rule_kind, rule_spans, span
from quartermill.llm.spans import find_matches, let, mask_spans
from quartermill.operators.lookups import (
    SMALL_TABLE_BYTES,
    broadcast_if_small,
    enrich_skewed,
    semi_join_skewed,
    estimate_size_bytes,
)
from quartermill.workspace import materialize, make_unique_name

# Matches digit groups, or a single token containing a digit or "@". Minimum six characters.
MENTION_PATTERN = (
    r"(?<![\p{L}\w.%+@-])(?:[+(]?[0-9][0-9\x20().-]{4,38}[0-9](?![\p{L}\w@])"
    r"|(?=[A-Za-z_.%+-]{0,64}+[0-9@])[\w@][\w.%+@-]{4,}\w)"
)
# A long alphanumeric token after one of these keywords is a seed of kind "secret".
CREDENTIAL_WORDS = ("key", "password", "secret", "token")
SECRET_PATTERN = r"^(?=.*[0-9])(?=.*[A-Za-z])[\w-]{20,}$"

_WORD, _GAP = r"\p{L}++", r"[^\p{L}\p{N}\n]{1,4}+"
_CONTEXT_CHARS = 80


class BootstrapConfig(NamedTuple):
    """Thresholds for accepting patterns and identifiers during bootstrapping."""

    # Minimum distinct known identifiers per pattern, so duplicate texts add no support.
    min_support: int = 5
    # Minimum ratio of the mention rate after the pattern to the rate after any word.
    min_lift: float = 10.0
    min_confidence: float = 0.6
    # Fraction of a pattern's confidence that is propagated. Limits semantic drift.
    decay: float = 0.95
    # Maximum iterations. Bootstrapping stops early if an iteration finds no new identifiers.
    turns: int = 5


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Append `rule_spans` and `learned_spans`, arrays of `kind, start, end`, to every row.

    Offsets are in code points, end-exclusive. A learned span is any mention of an accepted
    identifier not contained in a rule span. `seeds` optionally adds known identifiers as
    `value, kind`. Null and empty texts have no spans; duplicate rows and null ids pass through.
    Input columns are preserved, except that existing columns with either new name are overwritten.
    """
    mentions = materialize(_extract_mentions(docs))
    n_mentions = mentions.count()
    edges = _find_specific_edges(docs, mentions, config, n_mentions)
    identifiers = _learn_identifiers(
        _build_seed_identifiers(mentions, seeds), edges, config, n_mentions
    )
    uncovered = mentions.filter(~F.col("is_covered"))
    learned = _skew_safe_left_join(
        uncovered, identifiers.drop("confidence"), "value"
    ).dropna(subset="kind")
    sorted_matches = F.array_sort(F.collect_set(F.struct("start", "end", "kind")))
    learned = materialize(learned.groupBy("row").agg(sorted_matches), n_mentions)

    key_col = make_unique_name("row")
    matches_col = make_unique_name("places")
    learned = broadcast_if_small(learned.toDF(key_col, matches_col))
    spans = F.coalesce(
        F.transform(matches_col, lambda match: span(match["kind"], match)), F.array()
    )
    return (
        docs.join(learned, _row_key() == F.col(key_col), "left")
        .withColumns({"rule_spans": rule_spans(F.col("text")), "learned_spans": spans})
        .drop(key_col, matches_col)
    )


def mask_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Mask `find_personal_data` spans in `text` with tags like `[EMAIL]`. Nulls stay null."""
    annotated = find_personal_data(docs, seeds, config)
    masked = mask_spans(F.col("text"), F.concat("rule_spans", "learned_spans"))
    return annotated.withColumn("text", masked).drop("rule_spans", "learned_spans")


def _row_key() -> Column:
    """Build a join key that handles null and duplicate ids. Identical rows share the same spans."""
    return F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string")
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return each mention's `row, start, end, value`, its `patterns`, and its `seed` kind, if any.

    `is_covered` is true if a rule span contains the mention.
    """
    text, value = F.col("text"), F.col("value")

    def flag_covered(match: Column, spans: Column) -> Column:
        is_covered = F.exists(
            spans, lambda s: (s.start <= match.start) & (match.end <= s.end)
        )
        return match.withField("is_covered", is_covered)

    matches = find_matches(text, MENTION_PATTERN)
    flagged = let(
        rule_spans(text),
        lambda spans: F.transform(matches, lambda m: flag_covered(m, spans)),
    )
    mentions = docs.filter(text.rlike("[0-9@]")).select(
        _row_key().alias("row"), F.inline(flagged)
    )

    context = F.lower(F.right("before", F.lit(_CONTEXT_CHARS)))
    regex = rf"(?<!\p{{L}})(?:({_WORD}){_GAP})?({_WORD}){_GAP}\z"
    prev_word, last_word = (
        F.nullif(F.regexp_extract(context, regex, n), F.lit("")) for n in (1, 2)
    )
    secret_kind = F.when(
        last_word.isin(*CREDENTIAL_WORDS) & value.rlike(SECRET_PATTERN), "secret"
    )
    return mentions.select(
        "row",
        "start",
        "end",
        "value",
        "is_covered",
        F.array_compact(
            F.array(last_word, F.concat(prev_word, F.lit(" "), last_word))
        ).alias("patterns"),
        F.coalesce(rule_kind(value), secret_kind).alias("seed"),
    )


def _skew_safe_left_join(
    facts: DataFrame, dimension: DataFrame, join_key: str
) -> DataFrame:
    """Left join on a key that may be heavily skewed by a frequent identifier or pattern."""
    return enrich_skewed(
        facts,
        dimension,
        [join_key],
        dimension.drop(join_key).columns,
        SMALL_TABLE_BYTES,
    )


def _build_seed_identifiers(mentions: DataFrame, seeds: DataFrame | None) -> DataFrame:
    known = mentions.select("value", F.col("seed").alias("kind"))
    known = known if seeds is None else known.unionByName(seeds.select("value", "kind"))
    known = known.dropna().groupBy("value").agg(F.min("kind").alias("kind"))
    return known.withColumn("confidence", F.lit(1.0))


def _learn_identifiers(
    seeds: DataFrame, edges: DataFrame, config: BootstrapConfig, n_mentions: int
) -> DataFrame:
    """Bootstrap from the seeds and return all accepted identifiers as `value, kind, confidence`."""
    known = materialize(seeds, n_mentions)
    for _ in range(config.turns):
        scored_edges = materialize(
            _skew_safe_left_join(edges, known, "value"), n_mentions
        )
        patterns = materialize(
            _select_reliable_patterns(scored_edges, config), n_mentions
        )
        unlabeled_edges = scored_edges.filter(F.col("kind").isNull()).select(
            "pattern", "value"
        )
        candidates = _skew_safe_left_join(unlabeled_edges, patterns, "pattern").dropna()
        error_prob = F.exp(F.sum(F.log1p(-F.col("confidence"))))
        learned = candidates.groupBy("value").agg(
            F.max_by("kind", F.struct("confidence", "kind")).alias("kind"),
            F.round(config.decay * (1 - error_prob), 6).alias("confidence"),
        )
        learned = materialize(
            learned.filter(F.col("confidence") >= config.min_confidence), n_mentions
        )
        if learned.isEmpty():
            break
        known = materialize(known.unionByName(learned), n_mentions)
    return known


def _find_specific_edges(
    docs: DataFrame, mentions: DataFrame, config: BootstrapConfig, n_mentions: int
) -> DataFrame:
    """Return the distinct `pattern, value` pairs for patterns with sufficient support and lift.

    A stop word like "the" precedes many identifiers only because it is frequent. To filter these
    out, hits are compared with each pattern's total occurrences in the corpus.
    """
    edges = mentions.select(F.explode("patterns").alias("pattern"), "value")
    edges = materialize(edges.groupBy("pattern", "value").count(), n_mentions)
    patterns = materialize(
        edges.groupBy("pattern")
        .agg(F.sum("count").alias("hits"), F.count("*").alias("identifiers"))
        .filter(F.col("identifiers") >= config.min_support)
        .select("pattern", "hits"),
        n_mentions,
    )
    if patterns.isEmpty():
        return edges.select("pattern", "value").filter(F.lit(False))

    (n_words,) = docs.agg(F.sum(F.regexp_count("text", F.lit(_WORD)))).first()
    min_hit_rate = min(config.min_lift * n_mentions / n_words, 0.5)
    counts = _count_pattern_occurrences(docs, patterns.select("pattern")).join(
        patterns, "pattern"
    )
    specific = counts.filter(F.col("hits") >= min_hit_rate * F.col("count")).select(
        "pattern"
    )
    return materialize(
        semi_join_skewed(edges.drop("count"), materialize(specific, n_mentions)),
        n_mentions,
    )


def _count_pattern_occurrences(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count unigrams and bigrams, filtered to `patterns` if it is small enough to broadcast."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0)
    exploded = docs.select(words.alias("words")).select(
        "words", F.posexplode_outer("words")
    )
    bigram = F.concat(F.get("words", F.col("pos") - 1), F.lit(" "), "col")
    ngrams = exploded.select(F.explode(F.array("col", bigram)).alias("pattern"))
    if estimate_size_bytes(patterns) <= SMALL_TABLE_BYTES:
        ngrams = ngrams.join(F.broadcast(patterns), "pattern", "left_semi")
    return ngrams.groupBy("pattern").count()


def _select_reliable_patterns(
    scored_edges: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return `pattern, kind, confidence` for patterns with sufficient confidence and support."""
    by_kind = scored_edges.groupBy("pattern", "kind").agg(
        F.round(F.sum("confidence"), 6).alias("weight"),
        F.count("kind").alias("known"),
        F.count("*").alias("identifiers"),
    )
    patterns = by_kind.groupBy("pattern").agg(
        F.max_by("kind", F.struct("weight", "kind")).alias("kind"),
        F.round(F.sum("weight") / (F.sum("identifiers") + 1), 6).alias("confidence"),
        F.sum("known").alias("known"),
    )
    is_reliable = F.col("confidence") >= config.min_confidence
    return patterns.filter(is_reliable & (F.col("known") >= config.min_support)).drop(
        "known"
    )
