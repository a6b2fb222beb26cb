"""Secret detection and redaction based on known patterns and entropy, using only native Spark expressions.

A candidate is a long run of characters from one class. Its character counts and Shannon entropy are updated
incrementally over a sliding window. The whole candidate is reported if any window reaches the entropy threshold
for its class and the candidate matches no allow-list pattern.

Each row is scanned independently and in full, regardless of its id, with no shuffle. Null text is treated as empty.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.llm.corpus import pack_rows, unpack_with_text
from factorloom.llm.expressions import find_all, let, replace_spans, text_or_empty
from factorloom.validation import require_columns

KNOWN_KINDS = ("assign", "access", "hex")
ENTROPY_KIND = "entropy"

# Known secret patterns: credential assignments, access key ids and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 8
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
_HEX_PATTERN = "[0-9a-f]{32,}"


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII ``alphabet`` whose runs are flagged if ``window`` consecutive characters reach ``min_bits`` entropy."""

    alphabet: str
    window: int
    min_bits: float


# Each threshold is about a third of a bit below the entropy of a random window from that class.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, 20, 3.0),
    CharacterClass(string.ascii_letters + string.digits + "+/_-", 20, 3.7),
)

ALLOW_LIST = (
    # Words and numbers, alone or joined into identifiers and paths.
    r"^[/_+-]*+(?:(?:[A-Z]?[a-z]++(?:[A-Z][a-z]{2,}+)*+\d{0,4}+|[A-Z]++\d{0,4}+|\d++)(?:[/_+-]++|$))++$",
    # UUIDs.
    r"(?:^|/)\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # Documentation placeholders and sequential letters or digits.
    r"(?i:example|placeholder|changeme|xxxxxx|abcdefgh|01234567)",
)


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_assignments: bool = False,
) -> DataFrame:
    """Return each row's ``secrets``: an array of (``kind``, ``start``, ``stop``) spans sorted by start, then kind.

    Offsets are in code points. An assignment's span covers its value or, with ``whole_assignments``, runs from its
    name to the end of the value. ``allow_list`` contains Java regexes and never suppresses a known-pattern match.
    """
    require_columns(docs, ["doc_id", "text"])
    secrets = _detect_secrets(classes, allow_list, whole_assignments)
    return docs.select("doc_id", F.explode(F.array(secrets)).alias("secrets"))


def redact_secrets(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace each secret with ``mask``, merging overlapping spans. Null text stays null."""
    require_columns(docs, ["text"])
    masked = let(
        _detect_secrets(classes, allow_list),
        lambda secrets: replace_spans(F.col("text"), secrets, mask),
    )
    return unpack_with_text(
        pack_rows(docs, F.explode(F.array(masked)).alias("masked")), F.col("masked")
    )


def peak_entropy(candidate: Column, alphabet: str, window_size: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all sliding windows of ``candidate``.

    The candidate must have at least ``window_size`` characters. For character counts c, the entropy is
    log2(window_size) - sum(c * log2(c)) / window_size, so each step updates only two terms of the sum.
    """
    terms = F.lit(
        [count * math.log2(count) if count else 0.0 for count in range(window_size + 1)]
    )

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def update_count(state: Column, symbol: Column, delta: int) -> Column:
        old_count = state.counts[symbol]
        counts = F.transform(
            state.counts,
            lambda n, index: F.when(index == symbol, n + delta).otherwise(n),
        )
        return build_state(
            counts,
            state.total - terms[old_count] + terms[old_count + delta],
            state.lowest,
        )

    def find_min_total(symbols: Column) -> Column:
        def advance_window(acc: Column, i: Column) -> Column:
            trimmed = F.when(
                i >= window_size, update_count(acc, F.get(symbols, i - window_size), -1)
            ).otherwise(acc)
            extended = let(trimmed, lambda state: update_count(state, symbols[i], 1))
            is_full = i >= window_size - 1
            return let(
                extended,
                lambda x: build_state(
                    x.counts, x.total, F.least(x.lowest, F.when(is_full, x.total))
                ),
            )

        initial_state = build_state(
            F.array_repeat(F.lit(0), len(alphabet)), F.lit(0.0), F.lit(math.inf)
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial_state, advance_window
        ).lowest

    char_indices = F.transform(
        F.split(candidate, ""),
        lambda character: F.instr(F.lit(alphabet), character) - 1,
    )
    return math.log2(window_size) - let(char_indices, find_min_total) / window_size


def _detect_secrets(
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    whole_assignments: bool = False,
) -> Column:
    text = text_or_empty()
    matches = [
        _find_assignments(text, whole_assignments),
        find_all(text, _ACCESS_KEY_PATTERN),
        find_all(text, _HEX_PATTERN),
    ]
    ranked = [_with_rank(spans, rank) for rank, spans in enumerate(matches)]
    ranked += [
        _with_rank(_find_high_entropy_runs(text, char_class, allow_list), len(matches))
        for char_class in classes
    ]
    kinds = F.lit([*KNOWN_KINDS, ENTROPY_KIND])
    return F.transform(
        let(F.sort_array(F.concat(*ranked)), _deduplicate_sorted),
        lambda span: F.struct(
            kinds[span.rank].alias("kind"),
            span.start.alias("start"),
            span.stop.alias("stop"),
        ),
    )


def _with_rank(spans: Column, rank: int) -> Column:
    def add_rank(span: Column) -> Column:
        return F.struct(
            span.start.alias("start"),
            F.lit(rank).alias("rank"),
            span.stop.alias("stop"),
        )

    return F.transform(spans, add_rank)


def _deduplicate_sorted(ordered: Column) -> Column:
    return F.filter(
        ordered, lambda span, index: ~span.eqNullSafe(F.get(ordered, index - 1))
    )


def _find_assignments(text: Column, whole_assignments: bool) -> Column:
    """Find credential assignments. Short values are filtered after matching so that they still consume their text."""

    def value_length(match: Column) -> Column:
        return F.length(F.regexp_extract(match.found, _ASSIGNMENT_PATTERN, 2))

    def value_span(match: Column) -> Column:
        return F.struct(
            (match.stop - value_length(match)).alias("start"), match.stop.alias("stop")
        )

    matches = F.filter(
        find_all(text, _ASSIGNMENT_PATTERN),
        lambda match: value_length(match) >= _MIN_ASSIGNED_LENGTH,
    )
    return matches if whole_assignments else F.transform(matches, value_span)


def _find_high_entropy_runs(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
    runs = find_all(
        text, f"{_char_class_pattern(char_class.alphabet)}{{{char_class.window},}}"
    )
    candidates = F.filter(runs, lambda run: ~run.found.rlike(allow_pattern))
    return F.filter(
        candidates,
        lambda run: peak_entropy(run.found, char_class.alphabet, char_class.window)
        >= char_class.min_bits - 1e-9,
    )


def _char_class_pattern(alphabet: str) -> str:
    """Build a regex character class from contiguous ranges, since Java tests class members sequentially."""
    indexed_codes = enumerate(sorted(set(map(ord, alphabet))))
    ranges = (
        [code for _, code in run]
        for _, run in groupby(indexed_codes, lambda pair: pair[1] - pair[0])
    )
    return "[" + "".join(rf"\x{run[0]:02x}-\x{run[-1]:02x}" for run in ranges) + "]"
