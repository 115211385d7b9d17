"""Test the secret scanner against a pure-Python regex and entropy reference implementation.

All credentials in this file are fake and grant no access.
"""

import base64
import hashlib
import math
import random
import re
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from arrivalcast.llm.queries import secret_spans
from arrivalcast.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    REDACTION_MARKER,
    SecretScanner,
    max_window_entropy,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_df_with_ids,
    read_table_rows,
    with_conflicting_columns,
)

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
NON_SECRET_TEXTS = [
    "123e4567-e89b-12d3-a456-426614174000",
    "/usr/local/lib/python3/site-packages/quickly_jumping_fox",
    "AbstractSingletonProxyFactoryBeanWithJumpyQuiz",
    "subdermatoglyphicallyunfixable",
    "SOME_VERY_LONG_CONSTANT_WITH_JUMPY_QUIZ_2",
    "4029357733615890127465039182",
    "xK9mQ2vEXAMPLEp4Tz7Lw1Rb8Nc3",
    "Zm9vZm9vZm9vZm9vZm9vZm9vZm9v",
]


def best_window(text: str, width: int) -> float:
    windows = (
        Counter(text[i : i + width]).values() for i in range(len(text) - width + 1)
    )
    return max(
        -sum(count / width * math.log2(count / width) for count in counts)
        for counts in windows
    )


def spans(text: str | None) -> list[tuple[str, int, int]]:
    matched_spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    for char_class in CHARACTER_CLASSES:
        for match in re.finditer(
            f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}", text or ""
        ):
            is_allowlisted = any(
                regex.fullmatch(pattern.replace(r"\z", r"\Z"), match[0])
                for pattern in ALLOW_LIST
            )
            if (
                not is_allowlisted
                and best_window(match[0], char_class.window) >= char_class.threshold
            ):
                matched_spans.append((char_class.kind, *match.span()))
    return sorted(matched_spans, key=lambda span: span[1])


def littered(seed: int) -> str:
    rng = random.Random(seed)
    fragment_factories = [
        lambda: rng.randbytes(rng.randint(10, 22)).hex(),
        lambda: base64.b64encode(rng.randbytes(rng.randint(12, 40))).decode(),
        lambda: "AKIA"
        + base64.b32encode(rng.randbytes(15)).decode()[: rng.randint(14, 24)],
        lambda: rng.choice(
            ["Token", "API_KEY", "apikey", "passwd'", "ſecret", "toKen", "password"]
        ),
        lambda: rng.choice(
            [
                "=",
                " : ",
                '="',
                "=x",
                "\t=",
                "😀",
                "é\n",
                "\ufeff",
                " ",
                *NON_SECRET_TEXTS[:3],
            ]
        ),
    ]
    return "".join(
        factory() for factory in rng.choices(fragment_factories, [1, 1, 1, 3, 7], k=30)
    )


@pytest.mark.side_by_side
def test_reports_and_redacts_spans_by_code_point_offset(spark):
    texts = [*map(littered, range(300)), *EDGE_CASE_TEXTS, "secret=token = abcdefgh"]
    docs = with_conflicting_columns(make_documents_df(spark, texts), "secrets")
    actual = {row.doc_id: row.secrets for row in SecretScanner().scan(docs).collect()}
    assert actual == dict(enumerate(map(spans, texts)))

    def redact_text(text):
        secret_offsets = {i for _, start, end in spans(text) for i in range(start, end)}
        parts = (
            (
                REDACTION_MARKER * (i - 1 not in secret_offsets)
                if i in secret_offsets
                else char
            )
            for i, char in enumerate(text or "")
        )
        return text and "".join(parts)

    redacted_df = SecretScanner().redact(docs)
    assert redacted_df.columns == docs.columns
    assert_same_rows(
        redacted_df.select("doc_id", "text"), enumerate(map(redact_text, texts))
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_corpus_counts_and_digests_match_reference(spark, text_dirs, kind):
    expected = []
    for document in read_table_rows(text_dirs[kind], "documents"):
        all_spans = spans(document["text"])
        pattern_spans = [span for span in all_spans if span[0] in SECRET_PATTERNS]
        pattern_spans_str, all_spans_str = (
            ",".join(":".join(map(str, span)) for span in span_list)
            for span_list in (pattern_spans, all_spans)
        )
        counts = [
            sum(span[0] == pattern_name for span in pattern_spans)
            for pattern_name in SECRET_PATTERNS
        ]
        expected.append(
            (
                document["doc_id"],
                *counts,
                hashlib.sha256(pattern_spans_str.encode()).hexdigest(),
                all_spans_str,
            )
        )
    assert_same_rows(secret_spans(spark, text_dirs[kind]).drop("n_entropy"), expected)


@pytest.mark.parametrize(
    "kind", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_incremental_max_window_entropy_matches_reference(spark, kind):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(kind.alphabet[: 1 + n], k=kind.window + n * n))
        for n in range(40)
    ]
    actual = make_documents_df(spark, texts).select(
        "doc_id", max_window_entropy(F.col("text"), kind)
    )
    assert_same_rows(
        actual,
        [(doc_id, best_window(text, kind.window)) for doc_id, text in enumerate(texts)],
        tolerance=1e-8,
    )


def test_entropy_only_scan_flags_random_keys_and_skips_allowlisted_text(spark):
    keys = [
        base64.urlsafe_b64encode(random.Random(seed).randbytes(24)).decode()
        for seed in range(200)
    ]
    padded_key = "A" * 200 + keys[0] + "A" * 200
    flagged_df = (
        SecretScanner(patterns=())
        .scan(make_documents_df(spark, [*keys, padded_key, *NON_SECRET_TEXTS]))
        .filter("size(secrets) > 0")
    )
    flagged_texts = {row.text for row in flagged_df.collect()}
    assert (
        padded_key in flagged_texts
        and len(flagged_texts) >= 195
        and flagged_texts.isdisjoint(NON_SECRET_TEXTS)
    )
    no_allow_list_df = SecretScanner(patterns=(), allow_list=()).scan(
        make_documents_df(spark, NON_SECRET_TEXTS)
    )
    assert no_allow_list_df.filter("size(secrets) > 0").count() >= 4


@pytest.mark.side_by_side
def test_handles_many_secrets_and_long_character_runs(spark):
    many_secrets = "é password=made-up " * 20_000
    rows = [
        (1, many_secrets),
        (1, many_secrets),
        (2, "ab_Cd/" * 40_000),
        (3, "f" * 200_000),
        (None, "Abc" * 50_000 + "9x"),
    ]
    actual = (
        SecretScanner()
        .scan(make_documents_df_with_ids(spark, rows))
        .selectExpr("doc_id", "size(secrets)", "array_max(secrets.end)")
    )
    assert_same_rows(
        actual,
        [(1, 20_000, len(many_secrets) - 1)] * 2
        + [(2, 0, None), (3, 1, 200_000), (None, 0, None)],
    )
