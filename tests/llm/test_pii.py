"""Test PII detection and redaction. All addresses, numbers and passwords here are synthetic."""

import hashlib
import random
import re

import pytest

from tests.comparing import assert_rows_equal
from tests.llm import texts
from tests.llm.texts import EDGE_CASE_TEXTS, make_corpus, generate_prose
from tillwise.llm import queries
from tillwise.llm.pii import BootstrapConfig, find_personal_data, redact_personal_data


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = (
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 12 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


def is_address(value: str) -> bool:
    return all(float(octet) <= 255 for octet in value.split("."))


# Reference regex for each PII type, with the validator that a match must pass.
FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_address),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def expected_row(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, is_valid)) in enumerate(FORMATS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    counts = (sum(span[3] == kind for span in spans) for kind in FORMATS)
    return *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def redact(spark, originals, **settings) -> list[str]:
    redacted = redact_personal_data(
        make_corpus(spark, enumerate(originals)), BootstrapConfig(**settings)
    )
    return [row.text for row in redacted.orderBy("doc_id").collect()]


def test_fixed_format_detection_matches_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"@.. -+()_ab🛒é\n",
        "1",
        "255",
        "256",
        "0007",
        ".1.2",
        "x@y.z",
        "4111111111111111",
        "+49 30",
    ]
    noise = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    pii_edge_cases = [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "+4222222222222",
        "1.2.3.4@5.6.7.8",
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *pii_edge_cases, *noise]),
        (None, "a@b.c"),
        (0, "d@e.f"),
        (0, "d@e.f"),
    ]
    result = queries.personal_data(
        spark, texts.write_corpus(make_corpus(spark, rows), tmp_path)
    )
    assert_rows_equal(
        result.drop("spans"), [(doc_id, *expected_row(text)) for doc_id, text in rows]
    )
    assert "Python" not in texts.get_executed_plan(result)


def test_long_runs_and_many_spans_do_not_take_quadratic_time(spark):
    runs = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "+1" + "(" * 300_000,
        "a." * 99_999,
    ]
    originals = [*runs, "é a@b.cc" * 30_000, "a@b" + ".c" * 100_000]
    expected = [*runs, "é [EMAIL]" * 30_000, "[EMAIL]"]
    assert redact(spark, originals) == expected


@pytest.fixture(scope="module")
def letters() -> list[str]:
    """Return texts where card numbers and codes follow "account", and the codes also follow "member"."""
    rng = random.Random(2)
    cards = [n for n in map(str, range(4 * 10**15, 4 * 10**15 + 300)) if is_card(n)]
    codes = [f"AC-{n}77-X" for n in range(100, 106)]
    return [
        "my account is ZZ-991-Q.",
        "as a member K9-55501 may",
        "seen far from any cue: ZZ-991-Q",
        "the v10.2.33 of the ISO-8601",
        'password=hunter2hunter2, token = "0a1b2c3d"',
        *(
            f"{generate_prose(rng, 60)} account is {value} {generate_prose(rng, 60)}"
            for value in cards + codes
        ),
        *(
            f"{generate_prose(rng, 60)} member {code} {generate_prose(rng, 60)}"
            for code in codes
        ),
        *(
            f"{generate_prose(rng, 60)} the user{n}@example.com {generate_prose(rng, 60)}"
            for n in range(20)
        ),
    ]


def test_bootstrapping_finds_new_identifiers_from_known_pii_contexts(
    scattered, letters
):
    assert redact(scattered, letters)[:5] == [
        "my account is [IDENTIFIER].",
        "as a member [IDENTIFIER] may",
        "seen far from any cue: [IDENTIFIER]",
        "the v10.2.33 of the ISO-8601",
        'password=[IDENTIFIER], token = "[IDENTIFIER]"',
    ]


def test_single_step_without_seed_cues_uses_only_contexts_of_seed_matches(
    spark, letters
):
    redacted = redact(spark, letters, max_steps=1, seed_cues=())
    assert [a != b for a, b in zip(redacted[:5], letters)] == [
        True,
        False,
        True,
        False,
        False,
    ]


def test_access_keys_are_detected_without_cues_and_seed_bootstrapping(spark):
    # These access keys are fake.
    keys = [
        "AKIA" + "X" * 16,
        "ASIA" + "X7" * 8,
        "AIza" + "x" * 34 + "-",
        "ghp_" + "x1" * 18,
    ]
    clean_texts = ["ASIA and AKIA", "AKIA" + "X" * 17]
    redacted = redact(
        spark, [*(f"é login {key}." for key in keys), "login zz-12345", *clean_texts]
    )
    assert redacted == [
        *["é login [ACCESS_KEY]."] * 4,
        "login [IDENTIFIER]",
        *clean_texts,
    ]


def test_duplicates_add_no_support_and_overlapping_spans_get_one_tag(spark):
    originals = [
        None,
        "",
        "ref AB-12345",
        "🛒 +4222222222222 🛒",
        *["ref a@example.com"] * 20,
    ]
    assert redact(spark, originals) == [
        *originals[:3],
        "🛒 [PHONE] 🛒",
        *["ref [EMAIL]"] * 20,
    ]


def test_extra_columns_and_empty_tables(spark):
    docs = texts.with_conflicting_columns(make_corpus(spark, [(1, "at 10.0.0.1")]))
    redacted = redact_personal_data(docs)
    texts.assert_columns_preserved(redacted)
    assert_rows_equal(redacted.select("text", "n_chars"), [("at [IP]", 7)])
    assert find_personal_data(docs.limit(0)).isEmpty()
