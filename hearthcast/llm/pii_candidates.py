"""Extract candidate PII spans from text.

A match of one of the four base patterns that passes validation is always treated as PII. Any other
span is only a candidate, to be voted on by the labelers and scored by the classifier.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.pandas.types import from_arrow_type

from hearthcast.llm.words import map_texts

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "secret", "name")

# Context window for the labelers and the classifier, in code points on each side of a span.
CONTEXT_CHARS = 40

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "is_base": pa.bool_(),
        "passes_check": pa.bool_(),
        "value": pa.string(),
        "before": pa.string(),
        "after": pa.string(),
        "other_base_spans": pa.int64(),
    }
)


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdecimal()]


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    digits = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return int(digits) % 97 == 1


def _make_digit_count_check(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


class Recognizer(NamedTuple):
    """A regex recognizer for one kind of PII.

    ``hint`` is a cheap prefilter regex that must match every text that ``pattern`` matches. A match
    that fails ``check`` remains a candidate if it passes ``plausible``.
    """

    kind: str
    pattern: str
    hint: str
    is_base: bool = False
    check: Callable[[str], bool] | None = None
    plausible: Callable[[str], bool] = bool


# (*SKIP) skips the rest of a run once a match fails at its start. Later start positions would fail
# too, and retrying them would take quadratic time. Order matters: a candidate that is fully covered
# by spans from earlier recognizers is dropped.
RECOGNIZERS = (
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
        hint="[A-Z][0-9][0-9]",
        check=_is_iban,
    ),
    Recognizer(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}",
        hint="[0-9]",
    ),
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        hint="@",
        is_base=True,
    ),
    Recognizer(
        "ip",
        r"[0-9]++(*SKIP)(?:\.[0-9]+){3}",
        hint="[0-9]",
        is_base=True,
        check=_is_ip_address,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint=r"\+",
        is_base=True,
        check=_make_digit_count_check(10, 15),
        plausible=_make_digit_count_check(7, 17),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])+",
        hint="[0-9]",
        is_base=True,
        check=_is_card_number,
        plausible=_make_digit_count_check(13, 19),
    ),
    Recognizer(
        "national_id", r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])", hint="[0-9]"
    ),
    Recognizer(
        "phone",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-][0-9]{3,4}(?![\w-])",
        hint="[0-9]",
    ),
    Recognizer(
        "email",
        r"(?i)\b[a-z0-9._-]{1,64} ?[\[(]at[\])] ?[a-z0-9-]+(?:(?: ?[\[(]dot[\])] ?|\.)[a-z0-9-]+)+",
        hint=r"(?i)[\[(]at[\])]",
    ),
    Recognizer(
        "name",
        r"\b(?!(?:Call|Contact|Dear|Hello|Hi|Mr|Mrs|Ms|Dr|Herr|Frau|The)\b)"
        r"\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++){1,2}\b",
        hint=r"\p{Ll} \p{Lu}\p{Ll}",
    ),
)


def _iter_matches(text: str, recognizers: list[Recognizer]) -> Iterator[dict]:
    for recognizer in recognizers:
        for match in regex.finditer(recognizer.pattern, text):
            (start, end), value = match.span(), match[0]
            passes_check = recognizer.check(value) if recognizer.check else None
            if passes_check is not False or recognizer.plausible(value):
                yield {
                    "kind": recognizer.kind,
                    "start": start,
                    "end": end,
                    "is_base": recognizer.is_base and passes_check is not False,
                    "passes_check": passes_check,
                    "value": value,
                    "before": text[max(start - CONTEXT_CHARS, 0) : start],
                    "after": text[end : end + CONTEXT_CHARS],
                }


def _extract_spans(text: str, recognizers: list[Recognizer]) -> list[dict]:
    spans, covered = [], bytearray(len(text))
    for span in sorted(
        _iter_matches(text, recognizers), key=lambda span: not span["is_base"]
    ):
        start, end = span["start"], span["end"]
        if span["is_base"] or 0 in covered[start:end]:
            covered[start:end] = b"\1" * (end - start)
            spans.append(span)
    n_base = sum(span["is_base"] for span in spans)
    spans.sort(key=lambda span: (span["start"], KINDS.index(span["kind"])))
    return [span | {"other_base_spans": n_base - span["is_base"]} for span in spans]


def _extract_spans_batch(texts: pa.Array) -> pa.Array:
    rows_by_hint = {
        hint: np.flatnonzero(
            pc.match_substring_regex(texts, hint).to_numpy(zero_copy_only=False)
        )
        for hint in {recognizer.hint for recognizer in RECOGNIZERS}
    }
    recognizers_by_row = defaultdict(list)
    for recognizer in RECOGNIZERS:
        for row_index in rows_by_hint[recognizer.hint].tolist():
            recognizers_by_row[row_index].append(recognizer)
    spans = [
        (
            _extract_spans(texts[i].as_py(), recognizers_by_row[i])
            if i in recognizers_by_row
            else []
        )
        for i in range(len(texts))
    ]
    return pa.array(spans, pa.list_(_SPAN_TYPE))


def find_candidate_spans(text: Column) -> Column:
    """Return the base and candidate spans of a non-null text, sorted by start, then kind."""
    return map_texts(
        text, _extract_spans_batch, from_arrow_type(pa.list_(_SPAN_TYPE)).simpleString()
    )
