"""Test PII detection against reference regexes. All addresses, numbers and secrets are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from ruckmart.llm import queries
from ruckmart.llm.pii import find_personal_data, mask_personal_data
from tests.comparing import by_key, rows
from tests.llm.corpora import make_corpus_df, get_physical_plan


def extract_digits(text):
    return [int(character) for character in text if character in "0123456789"]


def is_card(text):
    checksum = sum(
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(extract_digits(text)))
    )
    return 14 <= len(extract_digits(text)) <= 19 and checksum % 10 == 0


BASE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def find_base_spans(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in BASE_PII_RULES.items()
        for match in re.finditer(pattern, text)
    )
    valid_spans = (
        (kind, *match.span())
        for kind, match in matches
        if BASE_PII_RULES[kind][1](match[0])
    )
    return sorted(valid_spans, key=lambda span: span[1])


def test_base_spans_match_reference_on_random_text(spark):
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "1",
        "0000000000025",
        "256",
        "1.2.3.4",
        "4111111111111111",
    ]
    fragments += ["😀", "+44 (20) 7946", "x", "\n", " order "]
    rng = random.Random(0)
    documents = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 40)))
        for doc_id in range(1500)
    ]
    spans_by_doc = by_key(
        find_personal_data(make_corpus_df(spark, documents)), "doc_id", "spans"
    )
    for doc_id, text in documents:
        assert [
            (span["kind"], span["start"], span["end"])
            for span in spans_by_doc[doc_id]
            if span["base"]
        ] == find_base_spans(text)


def test_masking_uses_checksums_and_context(spark):
    cases = {
        "😀 é ann@mail.example.org\ufeff.": "😀 é [EMAIL]\ufeff.",
        "4111 1111 1111 1111 or 4111 1111 1111 1112": "[CARD] or 4111 1111 1111 1112",
        "10.0.0.7 4111111111111111 10.0.0.256": "[IP] [PAN] 10.0.0.256",
        "GB82 WEST 1234 5698 7654 32, GB83WEST12345698765432x": "[IBAN], GB83WEST12345698765432x",
        "DE89370400440532013000 or DE88370400440532013001": "[IBAN] or DE88370400440532013001",
        "Call 202-555-0143": "Call [TEL]",
        "A hotel in lot 202-555-0143": "A hotel in lot 202-555-0143",
        "(202) 555-0143": "[TEL]",
        "Invoice (202) 555-0143": "Invoice (202) 555-0143",
        "123-45-6789 is the SSN": "[SSN] is the SSN",
        "SSN 000-45-6789": "SSN 000-45-6789",
        'token = "0a1b2c3d4e5f"': 'token = "[SECRET]"',
        'commit = "0a1b2c3d4e5f"': 'commit = "0a1b2c3d4e5f"',
        "+12025550143@sms.example.org and more": "[EMAIL] and more",
        "": "",
    }
    masked_df = mask_personal_data(make_corpus_df(spark, list(enumerate(cases))))
    assert [text for _, text in rows(masked_df, "doc_id", "text")] == list(
        cases.values()
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(masked_df))


def test_handles_nulls_duplicates_and_backtracking_prone_text(spark):
    pathological_texts = [
        "a" * 500_000 + "@",
        "1 " * 200_000,
        "7" * 300_000,
        "x@" + "y." * 100_000 + "z",
        "a@b.c " * 20_000,
    ]
    documents_df = make_corpus_df(
        spark, [(None, "a@b.c"), (-1, None), (-1, None), *enumerate(pathological_texts)]
    )
    counts_df = find_personal_data(documents_df).select("doc_id", F.size("spans"))
    assert rows(counts_df) == [
        (None, 1),
        (-1, 0),
        (-1, 0),
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 20_000),
    ]
    masked_df = mask_personal_data(documents_df)
    assert masked_df.columns == documents_df.columns
    assert rows(masked_df.where("doc_id IN (-1, 4)"), "text") == [
        (None,),
        (None,),
        ("[EMAIL] " * 20_000,),
    ]
    assert find_personal_data(make_corpus_df(spark, [])).collect() == []


def test_report_matches_reference_on_sample_data(spark, sample_folder):
    count_columns = (f"n_{kind}" for kind in BASE_PII_RULES)
    report = by_key(
        queries.personal_data(spark, sample_folder),
        "doc_id",
        *count_columns,
        "base_sha256",
    )
    for doc_id, text in rows(
        queries.read_table(spark, sample_folder, "documents"), "doc_id", "text"
    ):
        spans = find_base_spans(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        assert report[doc_id] == (
            *(sum(span[0] == kind for span in spans) for kind in BASE_PII_RULES),
            digest,
        )
