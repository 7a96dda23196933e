"""Test PII detection and masking. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

from quartermill.llm import queries
from quartermill.llm.pii import find_personal_data, mask_personal_data
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, write_corpus
from tests.support import assert_rows, make_df, get_physical_plan


def passes_luhn(digits: str) -> bool:
    return (
        sum(sum(divmod(int(d) * (1 + n % 2), 10)) for n, d in enumerate(digits[::-1]))
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, _: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", lambda _, d: 13 <= len(d) <= 19 and passes_luhn(d)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
}


def reference_pii_scan(doc_id: int, text: str | None) -> tuple:
    spans = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
        ]
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    ]
    return (
        doc_id,
        *map(len, spans),
        hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest(),
    )


def test_rule_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fillers = [*"aé😀  ..--+@@_%()\n0125", "255", "256", "0" * 30]
    fragments = [
        *fillers,
        "a@b.cd",
        "10.0.0.1",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 40)) for n in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS[:-1],
        "a@b.c_d@e.f+g@h.i",
        "😀 a@b.cd 1.2.3.4.5.6.7.8, " * 300,
    ]
    result_df = queries.personal_data(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    assert_rows(
        result_df.drop("spans"), [reference_pii_scan(*row) for row in enumerate(texts)]
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))


def test_long_runs_avoid_stack_overflow_and_catastrophic_backtracking(spark):
    fragments = ["7", "1 ", "1.", "a", "a.", "+1", "a@"]
    texts = [f"x@{fragment * 100_000} @ a@b.cd" for fragment in fragments]
    spans_df = find_personal_data(documents(spark, enumerate(texts))).select(
        "doc_id", "rule_spans"
    )
    for doc_id, spans in spans_df.collect():
        assert ("email", len(texts[doc_id]) - 6, len(texts[doc_id])) in map(
            tuple, spans
        )


def test_patterns_bootstrapped_from_seeds_mask_unseen_identifiers(spark):
    # Scores: "ring" 80/90, its nine local numbers 0.84, "hotline" 0.69, the number after it 0.66.
    training_texts = [f"ring +44 20 7946 00{n:02}" for n in range(80)]
    training_texts += [
        f"{cue} 555-01{n:02}" for cue in ("ring", "hotline:") for n in range(9)
    ]
    training_texts += [f"badge ZX-100{n}" for n in range(8)]
    training_texts += [
        f"the user{n}@example.org and {'the end of ' * 400}" for n in range(20)
    ]
    training_texts += ["copied user@example.org"] * 20
    cases = {
        "Please RING 555-0100.": "Please RING [PHONE].",
        "our hotline: 0800 555 019": "our hotline: [PHONE]",
        "seen bare, 555-0103 counts": "seen bare, [PHONE] counts",
        "my badge QQ-77777": "my badge [STAFF]",
        'token = "0123456789abcdef0123456789"': 'token = "[SECRET]"',
        "😀 1.2.3.4@example.org, 10.0.0.1": "😀 [EMAIL], [IP]",
    }
    non_pii_texts = ["the 1234567 of them", "copied 7654321", *EDGE_CASE_TEXTS]
    cases |= {text: text for text in non_pii_texts}
    rows = [(n, f"{prose(n, 60)}. {text}") for n, text in enumerate(training_texts)]
    rows += [(None, text) for text in cases] * 2
    seeds_df = make_df(
        spark, "value string, kind string", [(f"ZX-100{n}", "staff") for n in range(8)]
    )
    docs_df = documents(spark, rows)
    masked_df = mask_personal_data(docs_df, seeds_df)
    assert masked_df.columns == docs_df.columns
    assert_rows(
        masked_df.where("doc_id is null").select("text"),
        [(t,) for t in cases.values()] * 2,
    )
