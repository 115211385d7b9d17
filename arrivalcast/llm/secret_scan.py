"""Detect credentials in text using only column expressions.

Fixed patterns match well-known formats. The entropy scan finds the rest: every long run of one character class
is a candidate, and is scanned with a sliding window. The window's character counts are updated incrementally,
along with the sum of c * log2(c) used to compute its Shannon entropy. A candidate is a secret if any window
reaches the threshold of its class and no allow-list pattern matches the candidate.

Each row is processed independently, so there is no shuffle and there are no hot keys.
"""

import codecs
import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrivalcast.functions.sql import quoted
from arrivalcast.llm.arrays import let, prefix_sums, with_column_no_pushdown

REDACTION_MARKER = "[SECRET]"

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

# Fixed-point unit for sums of c * log2(c), so that rounding errors do not accumulate along a long candidate.
_PRECISION = 2**-32


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. Leftmost regex matches count if ``group`` has at least ``min_length`` characters."""

    kind: str
    expression: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII alphabet and the entropy threshold, in bits per character, at which a window is considered random."""

    kind: str
    alphabet: str
    window: int
    threshold: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 24, 3.6),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.8
    ),
)

# High-entropy strings that are not secrets. Each regex must match the entire candidate.
ALLOW_LIST = (
    r"[0-9_/+-]+",  # numbers and dates
    r"(?:[A-Z]?[a-z]{2,}+)++[0-9]{0,4}",  # words and camel case
    r"[_/+-]*+(?:(?:(?:[A-Z]?[a-z]{2,}+)++|[A-Z]++|[a-z])?+[0-9]{0,8}+(?:[_/+-]++|\z))++",  # paths and snake case
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",  # UUIDs
    r"sha(?:1|256|384|512)-.*",  # integrity digests
    r"(?i).*(?:example|placeholder|changeme|dummy|abcdefgh|01234567).*",  # placeholders and alphabets
)


@dataclass(frozen=True)
class SecretScanner:
    """Detects and redacts secrets. The allow-list applies only to the entropy scan, never to pattern matches.

    Both methods preserve all input rows and columns, including duplicate rows; new columns replace those of the
    same name. Null and empty texts contain no secrets, and long texts are scanned in full.
    """

    patterns: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST

    def scan(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``secrets``: the kind, start and exclusive end of each detected span, as zero-based code point offsets.

        Spans are sorted by start, then by kind in configured order. Spans of different kinds may overlap.
        """
        return with_column_no_pushdown(
            docs, "secrets", self._spans(F.col(quoted(text)).cast("string"))
        )

    def redact(
        self, docs: DataFrame, text: str = "text", marker: str = REDACTION_MARKER
    ) -> DataFrame:
        """Replace secrets with ``marker``, merging overlapping or adjacent spans. Other texts are unchanged."""
        content = F.col(quoted(text)).cast("string")

        def apply_redaction(spans: Column) -> Column:
            return F.when(
                F.size(spans) > 0, _redact_spans(content, spans, marker)
            ).otherwise(content)

        return with_column_no_pushdown(
            docs, text, let(self._spans(content), apply_redaction)
        )

    def _spans(self, text: Column) -> Column:
        text = F.coalesce(text, F.lit(""))
        spans = [
            F.array().cast(_SPANS_TYPE),
            *(_pattern_spans(text, pattern) for pattern in self.patterns),
        ]
        if self.classes:
            # Find runs of the combined alphabets in one pass, then search only those runs for each class.
            min_window = min(char_class.window for char_class in self.classes)
            runs = _find_matches(
                text,
                _build_run_regex(
                    "".join(char_class.alphabet for char_class in self.classes),
                    min_window,
                ),
            )
            spans.append(
                F.flatten(F.transform(runs, lambda run: self._random_spans(run)))
            )
        kinds = F.lit(
            [detector.kind for detector in (*self.patterns, *self.classes)]
        ).cast("array<string>")
        keyed_spans = F.transform(
            F.concat(*spans),
            lambda span: F.struct(
                span.start, F.array_position(kinds, span.kind), span.alias("span")
            ),
        )
        return F.sort_array(keyed_spans)["span"]

    def _random_spans(self, run: Column) -> Column:
        allow_regex = (
            "|".join(rf"\A(?:{expression})\z" for expression in self.allow_list)
            or "(?!)"
        )

        def find_class_spans(char_class: CharacterClass) -> Column:
            def is_secret(match: Column) -> Column:
                return ~match.value.rlike(allow_regex) & (
                    max_window_entropy(match.value, char_class, char_class.threshold)
                    >= char_class.threshold
                )

            secrets = F.filter(
                _find_matches(
                    run.value, _build_run_regex(char_class.alphabet, char_class.window)
                ),
                is_secret,
            )
            return F.transform(
                secrets,
                lambda match: _span(
                    char_class.kind, run.start + match.start, match.value
                ),
            )

        return F.concat(*map(find_class_spans, self.classes))


def max_window_entropy(
    candidate: Column, char_class: CharacterClass, stop_threshold: float = math.inf
) -> Column:
    """Return the maximum Shannon entropy over all sliding windows of ``candidate``.

    The candidate must use the class's alphabet and be at least one window long. Once a window reaches
    ``stop_threshold``, the counts are no longer updated and that window's entropy is returned.
    """
    weights = [
        round(count * math.log2(count or 1) / _PRECISION)
        for count in range(char_class.window + 1)
    ]
    deltas = F.lit(
        [after - before for before, after in zip(weights, weights[1:])]
    ).cast("array<bigint>")

    def entropy(weight: Column) -> Column:
        return math.log2(char_class.window) - weight * (_PRECISION / char_class.window)

    def build_state(counts: Column, weight: Column, min_weight: Column) -> Column:
        return F.struct(
            counts.alias("counts"), weight.alias("weight"), min_weight.alias("least")
        )

    def find_min_weight(symbols: Column) -> Column:
        def slide_window(state: Column, index: Column) -> Column:
            incoming = symbols[index]
            outgoing = F.get(symbols, index - char_class.window)
            counts = F.transform(
                state.counts,
                lambda count, symbol: count
                + (symbol == incoming).cast("int")
                - symbol.eqNullSafe(outgoing).cast("int"),
            )
            decrement = F.coalesce(deltas[state.counts[outgoing] - 1], F.lit(0))
            weight = (
                state.weight
                - decrement
                + deltas[
                    state.counts[incoming] - incoming.eqNullSafe(outgoing).cast("int")
                ]
            )
            next_state = build_state(
                counts,
                weight,
                F.when(index >= char_class.window - 1, F.least(state.least, weight)),
            )
            return F.when(entropy(state.least) >= stop_threshold, state).otherwise(
                next_state
            )

        initial_state = build_state(
            F.array_repeat(F.lit(0), len(char_class.alphabet)),
            F.lit(0).cast("long"),
            F.lit(None).cast("long"),
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial_state, slide_window
        ).least

    def to_symbols(content: Column) -> Column:
        def symbol_at(position: Column) -> Column:
            return (
                F.position(
                    F.substr(content, position, F.lit(1)).cast("string"),
                    F.lit(char_class.alphabet),
                )
                - 1
            )

        return F.transform(F.sequence(F.lit(1), F.length(content)), symbol_at)

    return entropy(let(let(candidate.cast("binary"), to_symbols), find_min_weight))


def _build_run_regex(alphabet: str, min_length: int) -> str:
    char_regex = f"[{re.escape(''.join(sorted(set(alphabet))))}]"
    return f"(?<!{char_regex}){char_regex}{{{min_length},}}"


def _pattern_spans(text: Column, pattern: SecretPattern) -> Column:
    def meets_min_length(match: Column) -> Column:
        captured = (
            F.regexp_extract(match.value, pattern.expression, pattern.group)
            if pattern.group
            else match.value
        )
        return F.length(captured) >= pattern.min_length

    valid_matches = F.filter(_find_matches(text, pattern.expression), meets_min_length)
    return F.transform(
        valid_matches, lambda match: _span(pattern.kind, match.start, match.value)
    )


def _span(kind: str, start: Column, value: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        start.alias("start"),
        (start + F.length(value)).alias("end"),
    )


def _find_matches(text: Column, expression: str) -> Column:
    """Return each leftmost match's value and start, which is the total length of the preceding gaps and matches."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, expression), 1, F.size(values))
        ends = prefix_sums(
            F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value))
        )
        matches = F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(
                value.alias("value"), (end - F.length(value)).alias("start")
            ),
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(expression), 0), add_offsets)


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    """Redact ``spans`` by joining the gaps around them with ``marker``.

    With starts and ends sorted independently, no span covers the text between the n-th end and the next start.
    """
    gaps = F.arrays_zip(
        F.array_prepend(F.sort_array(spans["end"]), 0).alias("start"),
        F.array_append(spans["start"], F.length(text)).alias("end"),
    )
    valid_gaps = F.filter(
        gaps,
        lambda gap, index: (gap.start < gap.end)
        | (index == 0)
        | (index == F.size(spans)),
    )

    def join_gaps(encoded: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            gap_bytes = F.substr(encoded, 4 * gap.start + 1, 4 * (gap.end - gap.start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), gap_bytes), "UTF-32")

        return F.array_join(F.transform(valid_gaps, extract_gap), marker)

    # UTF-32 is fixed-width, so each gap can be sliced by offset without scanning the text from the start.
    return let(F.encode(F.make_valid_utf8(text), "UTF-32"), join_gaps)
