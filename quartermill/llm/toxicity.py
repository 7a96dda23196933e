"""Score document toxicity from the clauses matched by the abuse grammar.

Training learns additional insult words and stems, and the weights of the grammar's cues. A clause's
cue weights sum to its log-odds of being toxic. A document is toxic if any of its clauses is
(noisy-OR), so document length does not dilute the score.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.llm import abuse_grammar
from quartermill.llm.abuse_grammar import HARM, INSULT, LINE, PRIOR_WEIGHTS, WORD
from quartermill.llm.arrays import lengths_to_offsets, segment_sums
from quartermill.llm.transducers import collect_arc_cues
from quartermill.llm.words import select_texts
from quartermill.operators.lookups import broadcast_if_small
from quartermill.workspace import materialize

TOKEN_PATTERN = r"""[\p{L}\p{M}\p{N}]++(?:'\p{L}++)?|[.!?;,:\n"“”„«»]"""
# A stem is a word prefix with a trailing hyphen, used to match inflected forms.
STEM_LETTERS = 4
# Standard deviation of the Gaussian prior on each weight, in log-odds.
PRIOR_STDDEV = 4.0

_ROWS_PER_BATCH = 1000


class ToxicityModel(NamedTuple):
    """Learned insults and cue weights. The defaults correspond to the untrained grammar."""

    insults: Sequence[str] = ()
    weights: Mapping[str, float] = PRIOR_WEIGHTS


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return each row's `doc_id`, a `score` from 0 to 1, and the cues of its matched `clauses`.

    Only the text is scored, without truncation. Texts with no match, including null and empty
    texts, get the background score. Duplicate rows and null ids are preserved.
    """
    weights = F.create_map(
        *(F.lit(part) for item in model.weights.items() for part in item)
    )

    def add_hazard(total: Column, cues: Column) -> Column:
        log_odds = F.aggregate(cues, F.lit(0.0), lambda acc, cue: acc + weights[cue])
        return total + F.log1p(F.exp(log_odds))

    hazard = F.aggregate("clauses", F.log1p(F.exp(weights["background"])), add_hazard)
    matched = _match_clauses(select_texts(docs), "doc_id", model.insults)
    return matched.select("doc_id", (-F.expm1(-hazard)).alias("score"), "clauses")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 40_000,
    min_documents: int = 2,
    min_precision: float = 0.8,
) -> ToxicityModel:
    """Fit a model to `doc_id, toxic` labels, ignoring nulls and taking the maximum per document.

    If there are more than `max_rows` labels, a deterministic sample of about that size is used.
    This also bounds the model size, since each learned insult must be the top-ranked term in at
    least `min_documents` toxic texts.
    """
    labels = labels.select(
        "doc_id", F.col("toxic").cast("bigint").alias("toxic")
    ).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    is_sampled = F.pmod(F.xxhash64("doc_id"), F.lit(max(labels.count(), 1))) < max_rows
    examples = select_texts(docs).join(
        broadcast_if_small(labels.filter(is_sampled)), "doc_id"
    )
    examples = materialize(examples.select("toxic", "text"))

    insults = _learn_insults(examples, min_documents, min_precision)
    matched = _match_clauses(examples, "toxic", insults)
    clause_counts = F.transform(
        F.array_sort(F.array_distinct("clauses")),
        lambda cues: F.struct(
            cues, F.size("clauses") - F.size(F.array_remove("clauses", cues))
        ),
    )
    example_groups = (
        matched.groupBy("toxic", clause_counts.alias("tally")).count().collect()
    )
    return ToxicityModel(insults, _fit_weights(sorted(example_groups)))


def _tokens(text_col: str) -> Column:
    normalized = F.replace(F.lower(text_col), F.lit("’"), F.lit("'"))
    return F.regexp_extract_all(normalized, F.lit(TOKEN_PATTERN), 0)


def _learn_insults(
    examples: DataFrame, min_documents: int, min_precision: float
) -> list[str]:
    """Return words and stems that occur almost only in toxic texts and rank first in some of them.

    Every rare word in a heavily duplicated toxic text occurs only in toxic texts. To exclude these,
    each distinct text votes for its term with the highest smoothed precision, and terms with fewer
    than `min_documents` votes are dropped.
    """
    stems = F.transform(
        "words", lambda word: F.concat(word.substr(1, STEM_LETTERS), F.lit("-"))
    )
    words = examples.select(
        "toxic",
        F.xxhash64("text").alias("text"),
        F.array_distinct(_tokens("text")).alias("words"),
    )
    terms = words.select(
        "toxic", "text", F.explode(F.array_union("words", stems)).alias("term")
    )
    candidates = materialize(
        terms.groupBy("term")
        .agg(F.sum("toxic").alias("support"), F.count("*").alias("documents"))
        .filter(F.col("support") >= min_documents)
        .filter(F.col("support") >= min_precision * F.col("documents"))
    )
    precision = (F.col("support") + 1) / (F.col("documents") + 2)
    votes = (
        terms.filter("toxic = 1")
        .join(broadcast_if_small(candidates), "term")
        .groupBy("text")
        .agg(F.max_by("term", F.struct(precision, F.col("term").endswith("-"), "term")))
        .toDF("text", "term")
    )
    selected_terms = (
        votes.groupBy("term").count().filter(F.col("count") >= min_documents)
    )
    return sorted(row["term"] for row in selected_terms.collect())


def _match_clauses(texts: DataFrame, key_col: str, insults: Sequence[str]) -> DataFrame:
    """Run the grammar over each text and return the bigint `key_col` and the matched `clauses`."""
    transitions = abuse_grammar.build_clause_transition_table()
    lexicon = dict.fromkeys(insults, INSULT) | abuse_grammar.built_in_kinds()
    lexicon_terms = pa.array(list(lexicon))
    lexicon_kinds = np.array([*lexicon.values(), WORD], np.uint8)
    stems = pa.array([term[:-1] for term in insults if term.endswith("-")], pa.string())

    def classify_tokens(tokens: pa.Array) -> np.ndarray:
        encoded = tokens.dictionary_encode()
        kinds = lexicon_kinds[
            pc.index_in(encoded.dictionary, lexicon_terms).fill_null(-1).to_numpy()
        ]
        has_stem = pc.is_in(
            pc.utf8_slice_codeunits(encoded.dictionary, 0, STEM_LETTERS), stems
        )
        kinds[has_stem.to_numpy(zero_copy_only=False) & (kinds == WORD)] = INSULT
        return kinds[encoded.indices.to_numpy()]

    def extract_clauses(tokens: pa.ListArray) -> pa.Array:
        kinds = classify_tokens(tokens.flatten())
        offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
        clauses = [[]] * len(tokens)
        # Skip rows with no insult or harm verb, since the grammar emits no cues for them.
        for row in np.flatnonzero(
            segment_sums((kinds == INSULT) | (kinds == HARM), offsets)
        ):
            symbols = kinds[offsets[row] : offsets[row + 1]].tolist()
            clauses[row] = collect_arc_cues(transitions, [*symbols, LINE])
        return pa.array(clauses, pa.list_(pa.list_(pa.string())))

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                chunk = batch.slice(start, _ROWS_PER_BATCH)
                yield pa.record_batch(
                    {
                        key_col: chunk[key_col],
                        "clauses": extract_clauses(chunk["tokens"]),
                    }
                )

    tokens = texts.select(key_col, _tokens("text").alias("tokens"))
    return tokens.mapInArrow(
        match_partition, f"{key_col} bigint, clauses array<array<string>>"
    )


def _fit_weights(
    example_groups: Sequence[tuple], max_iterations: int = 2000
) -> dict[str, float]:
    """Estimate maximum a posteriori weights from `(label, clause counts, text count)` tuples.

    It is unknown which clause made a text toxic, so this uses expectation-maximization: it
    alternates between computing expected toxic clause counts and taking a Newton step of the
    logistic regression on those counts.
    """
    counters = [
        Counter(
            {("background",): 1} | {tuple(cues): count for cues, count in clause_counts}
        )
        for _, clause_counts, _ in example_groups
    ]
    patterns = sorted(set().union(*counters))
    if not patterns:
        return dict(PRIOR_WEIGHTS)
    features = np.array(
        [[pattern.count(cue) for cue in PRIOR_WEIGHTS] for pattern in patterns]
    )
    pattern_counts = np.array(
        [[counter[pattern] for pattern in patterns] for counter in counters], float
    )
    labels, text_counts = np.array(
        [(label, count) for label, _, count in example_groups], float
    ).T
    weights = prior = np.array(list(PRIOR_WEIGHTS.values()))
    pattern_totals = text_counts @ pattern_counts
    prior_precision = PRIOR_STDDEV**-2
    for _ in range(max_iterations):
        hazards = np.logaddexp(0, features @ weights)
        probs = -np.expm1(-hazards)
        expected_toxic = (
            (text_counts * labels / -np.expm1(-pattern_counts @ hazards))
            @ pattern_counts
            * probs
        )
        gradient = features.T @ (
            expected_toxic - pattern_totals * probs
        ) - prior_precision * (weights - prior)
        hessian = features.T * (pattern_totals * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + prior_precision * np.eye(len(prior)), gradient)
        weights = weights + step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-5:
            break
    return dict(zip(PRIOR_WEIGHTS, weights.tolist()))
