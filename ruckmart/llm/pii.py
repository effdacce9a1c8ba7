"""PII detection and masking using only built-in Spark functions, with no shuffle.

A regular expression finds candidate spans, a checksum or range check validates them, and context words raise or lower
their score. The patterns have limited backtracking, so run time is linear in text length for any input.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ruckmart.llm.expressions import let, prefix_sums, prefix_scan

# Scores are percentages. The context extends `_CONTEXT_CHARACTERS` characters on either side of a span.
MIN_SCORE = 50
_SUPPORT, _DOUBT, _CONTEXT_CHARACTERS = 35, 30, 40


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Validate the length and mod-97 checksum of an IBAN (ISO 13616)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(F.replace(account, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.length(rotated).between(15, 34) & (
        F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    )


def _make_card_validator(min_digits: int) -> Callable[[Column], Column]:
    return lambda match: F.length(_extract_digits(match)).between(
        min_digits, 19
    ) & passes_luhn(_extract_digits(match))


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one kind of PII.

    `hint` is a prefilter regex: texts that don't match it are skipped. `supports` and `doubts` are lowercase context
    words that raise and lower the score. A `base` span is reported even when nested in another span.
    """

    kind: str
    pattern: str
    hint: str
    score: int
    supports: str
    doubts: str = "example dummy"
    confirms: Callable[[Column], Column] = lambda match: F.lit(True)
    base: bool = False


_DIGIT = "[0-9]"
_BOUNDARY_TEMPLATE = "(?<![0-9A-Za-z])(?:{})(?![0-9A-Za-z])"
_CARD_CONTEXT_WORDS = "card credit debit visa mastercard amex karte carte tarjeta"
_PHONE_CONTEXT_WORDS = "phone tel call mobile fax telefon téléphone teléfono"
_NEGATIVE_CONTEXT_WORDS = "order invoice isbn serial tracking timestamp"

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        score=85,
        supports="mail email contact write correo courriel",
        base=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        hint=_DIGIT,
        score=80,
        supports="ip host server address client",
        doubts="version release section",
        confirms=_is_ipv4_address,
        base=True,
    ),
    Recognizer(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        _DIGIT,
        80,
        _CARD_CONTEXT_WORDS,
        _NEGATIVE_CONTEXT_WORDS,
        _make_card_validator(14),
        base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _DIGIT,
        80,
        _PHONE_CONTEXT_WORDS,
        _NEGATIVE_CONTEXT_WORDS,
        _is_phone,
        base=True,
    ),
    # Card and phone numbers in standard formats, which are detected even when adjacent to other numbers.
    Recognizer(
        "pan",
        _BOUNDARY_TEMPLATE.format(
            "[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}"
        ),
        hint=_DIGIT,
        score=60,
        supports=_CARD_CONTEXT_WORDS,
        doubts=_NEGATIVE_CONTEXT_WORDS,
        confirms=_make_card_validator(13),
    ),
    Recognizer(
        "tel",
        _BOUNDARY_TEMPLATE.format(
            r"(?:(?:\+[0-9]{1,3} ?)?\([0-9]{3}\) ?|\+[0-9]{1,3}[ .-][0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        ),
        hint=_DIGIT,
        score=60,
        supports=_PHONE_CONTEXT_WORDS,
        doubts=_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "tel",
        _BOUNDARY_TEMPLATE.format("[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}"),
        _DIGIT,
        30,
        _PHONE_CONTEXT_WORDS,
        _NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        _BOUNDARY_TEMPLATE.format(
            "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)"
        ),
        hint=_DIGIT,
        score=80,
        supports="iban bank account konto compte cuenta",
        confirms=passes_mod_97,
    ),
    Recognizer(
        "ssn",
        _BOUNDARY_TEMPLATE.format("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        hint=_DIGIT,
        score=40,
        supports="ssn social taxpayer",
        doubts=_NEGATIVE_CONTEXT_WORDS,
        confirms=_is_social_security_number,
    ),
    # Access keys with a documented prefix, and values assigned to credential names such as `password`.
    Recognizer(
        "secret",
        _BOUNDARY_TEMPLATE.format("AKIA[A-Z0-9]{16}"),
        "AKIA",
        80,
        "key access",
    ),
    Recognizer(
        "secret",
        r"""(?<=[=:] ?["']?)[A-Za-z0-9_+/-]{8,}+""",
        hint="[=:]",
        score=25,
        supports="password passwd secret token api apikey",
        confirms=lambda match: match.rlike(_DIGIT),
    ),
)

_SPANS_TYPE = "array<struct<start: long, place: int, end: long, kind: string, score: int, base: boolean>>"
_RECOGNIZERS_TYPE = "array<struct<kind string, pattern string, score int, supports string, doubts string, base boolean>>"


def _find_candidate_matches(text: Column, recognizer: Recognizer) -> Column:
    """Return a struct of all `matches` of a recognizer's pattern and their `is_confirmed` validation flags."""
    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0),
        lambda matches: F.struct(
            matches.alias("matches"),
            F.transform(matches, recognizer.confirms).alias("is_confirmed"),
        ),
    )


def _recognizers_literal(recognizers: Sequence[Recognizer]) -> Column:
    """Encode the recognizers as a constant array, so that one expression can locate and score all their matches."""
    configs = [
        {name: value for name, value in vars(recognizer).items() if not callable(value)}
        for recognizer in recognizers
    ]
    return F.from_json(F.lit(json.dumps(configs)), _RECOGNIZERS_TYPE)


def _score_spans(
    text: Column, candidates: Column, recognizer: Column, recognizer_index: Column
) -> Column:
    """Locate and score one recognizer's spans. Invalid matches get a null score; return null if none is valid.

    Offsets are derived from the lengths of the matches and of the gaps between them.
    """

    def compute_score(before: Column, after: Column) -> Column:
        context_size = F.lit(_CONTEXT_CHARACTERS)
        context = F.split(
            F.lower(
                F.concat_ws(
                    " ", F.right(before, context_size), F.left(after, context_size)
                )
            ),
            r"\P{L}+",
        )

        def has_context_word(field: str) -> Column:
            return F.arrays_overlap(context, F.split(recognizer[field], " ")).cast(
                "int"
            )

        return F.least(
            recognizer["score"]
            + has_context_word("supports") * _SUPPORT
            - has_context_word("doubts") * _DOUBT,
            F.lit(100),
        )

    def locate_spans(gaps: Column) -> Column:
        def build_span(ends: Column, match: Column, index: Column) -> Column:
            score = F.when(
                candidates["is_confirmed"][index],
                compute_score(gaps[index], gaps[index + 1]),
            )
            end = ends[index + 1]
            return F.struct(
                end - F.length(match),
                recognizer_index,
                end,
                recognizer["kind"],
                score,
                recognizer["base"],
            )

        lengths = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return let(
            prefix_sums(lengths),
            lambda ends: F.transform(
                matches, lambda match, index: build_span(ends, match, index)
            ),
        )

    matches = candidates["matches"]
    return F.when(
        F.array_contains(candidates["is_confirmed"], True),
        let(F.split(text, recognizer["pattern"]), locate_spans),
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset before each of the sorted spans, followed by the overall maximum."""
    return prefix_scan(spans["end"], lambda max_end, end: F.greatest(max_end, end))


def detect_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> Column:
    """Detect PII in the full text and return an array of structs with `kind`, `start`, `end`, `score` and `base`.

    Offsets are zero-based code points, and `end` is exclusive. Spans are sorted by start, then by recognizer order.
    Each recognizer takes the leftmost non-overlapping matches and drops those that fail validation. Spans from
    different recognizers may overlap, but only a base span may be nested in an earlier one. Context never lowers a
    base span's score below `MIN_SCORE`. A null or empty text has no spans.
    """
    hints = list(dict.fromkeys(recognizer.hint for recognizer in recognizers))

    def find_spans(hint_matched: Column) -> Column:
        results = F.array(
            *(
                F.when(
                    hint_matched[hints.index(recognizer.hint)],
                    _find_candidate_matches(text, recognizer),
                )
                for recognizer in recognizers
            )
        )
        spans = F.transform(
            results,
            lambda candidates, index: _score_spans(
                text, candidates, _recognizers_literal(recognizers)[index], index
            ),
        )
        spans = F.flatten(F.array_compact(spans)).cast(_SPANS_TYPE)
        return F.sort_array(F.filter(spans, lambda span: span["score"] >= min_score))

    def drop_nested(spans: Column) -> Column:
        return let(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans,
                lambda span, index: span["base"] | (span["end"] > max_ends[index]),
            ),
        )

    spans = let(
        let(F.array(*(text.rlike(hint) for hint in hints)), find_spans), drop_nested
    )
    fields = ("kind", "start", "end", "score", "base")
    return F.transform(
        spans, lambda span: F.struct(*(span[name].alias(name) for name in fields))
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a label for its kind, such as `[EMAIL]`. Overlapping spans are merged. Null stays null."""

    def rebuild_text(pii_spans: Column, utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 is fixed-width, so offsets need no scan. Prepend a byte order mark because decoding strips one.
            chunk = F.substring(
                utf32, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return F.decode(
                F.concat(F.lit("\ufeff".encode("utf-32-be")), chunk), "UTF-32"
            )

        def build_segment(span: Column, index: Column) -> Column:
            label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= max_ends[index],
                F.concat(slice_text(max_ends[index], span["start"]), label),
            )

        return F.concat(
            F.array_join(F.transform(pii_spans, build_segment), ""),
            slice_text(F.array_max(max_ends), F.length(text)),
        )

    def apply_mask(pii_spans: Column) -> Column:
        encoded = F.encode(text, "UTF-32")
        masked_text = let(
            encoded,
            lambda utf32: let(
                _running_max_end(pii_spans),
                lambda max_ends: rebuild_text(pii_spans, utf32, max_ends),
            ),
        )
        return F.when(F.size(pii_spans) > 0, masked_text).otherwise(text)

    return let(spans, apply_mask)


def find_personal_data(
    documents: DataFrame, recognizers: Sequence[Recognizer] = RECOGNIZERS
) -> DataFrame:
    """Return `doc_id` and the PII `spans` in `text` for every row, including duplicates. Other columns are ignored."""
    return documents.select(
        "doc_id", detect_pii_spans(F.col("text"), recognizers).alias("spans")
    )


def mask_personal_data(
    documents: DataFrame, recognizers: Sequence[Recognizer] = RECOGNIZERS
) -> DataFrame:
    """Mask PII in the `text` column of every row, leaving other columns unchanged."""
    return documents.withColumn(
        "text", mask_spans(F.col("text"), detect_pii_spans(F.col("text"), recognizers))
    )
