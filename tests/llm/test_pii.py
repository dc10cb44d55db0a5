"""Test detection and masking of PII and the terms that disclose it. All names, addresses and numbers are synthetic."""

import math
import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.comparing import get_physical_plan, collect_sorted_rows, fetch_sql_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tripmetrics.llm import queries
from tripmetrics.llm.pii import RedactionPolicy, find_entities, sanitise


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def entities_by_definition(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def letters() -> list[str]:
    """Build a corpus in which one email address always co-occurs with two rare terms among common words."""
    pii_texts = [
        f"Write to Marlowe Quixby at mq@example.org about the {topic}."
        for topic in ("roof", "rent", "keys")
    ]
    duplicate_texts = ["Ask Zorvath on +1 555 010 9999 about the rent."] * 5
    clean_texts = [
        f"Write to the market at once on day {n}, and ask about the roof, rent or keys."
        for n in range(200)
    ]
    return [*pii_texts, "Quixby is also a village.", *duplicate_texts, *clean_texts]


def test_entities_match_reference_detectors(spark):
    rng = random.Random(1)
    fragments = [
        *"019..  --+()@_a\U0001f600\n",
        "255",
        "256",
        "4111 1111",
        "4111111111111111",
        "b.c",
        "1.2.3.4",
        "+49 30",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(3000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "0000000000000000000001.1.1.1",
        "99999999999.1.1.1",
    ]
    entities_df = documents(spark, texts).select("doc_id", find_entities(F.col("text")))
    spans = [
        [(span.kind, span.start, span.end) for span in doc_spans]
        for _, doc_spans in collect_sorted_rows(entities_df)
    ]
    assert spans == list(map(entities_by_definition, texts))
    assert {
        kind for doc_spans in spans for kind, *_ in doc_spans
    } == REFERENCE_DETECTORS.keys()


def test_masking_handles_edge_cases_overlapping_entities_and_long_texts(spark):
    cases = {text: text or "" for text in EDGE_CASE_TEXTS} | {
        "\U0001f600 a@b.cd\ufeff\U0001f600 10.0.0.1": "\U0001f600 [EMAIL]\ufeff\U0001f600 [IP]",
        "root@10.0.0.1 and +4222222222222.": "[EMAIL] and [PHONE].",
        "4111 1111 1111 1111@b.cd!": "[CARD][EMAIL]!",
        "7" * 300_000 + "@": "7" * 300_000 + "@",
        "x@" + "y." * 100_000 + "z": "[EMAIL]",
        " ".join(f"to u{n}@b.cd" for n in range(5000)): " ".join(["to [EMAIL]"] * 5000),
    }
    docs_df = with_conflicting_columns(
        documents(spark, cases, [None, *range(1, len(cases))]),
        "spans",
        "entities",
        "digest",
        "row",
    )
    masked_df = sanitise(docs_df, RedactionPolicy(min_texts=2))
    assert masked_df.columns == [*docs_df.drop("spans").columns, "spans", "sanitised"]
    assert dict(masked_df.select("text", "sanitised").collect()) == cases
    assert set(collect_sorted_rows(masked_df, "entities", "digest", "row")) == {
        ("entities", "digest", "row")
    }


def test_generalises_or_masks_disclosing_terms_only_in_documents_with_pii(
    spark, letters
):
    masked = [
        text
        for _, text in collect_sorted_rows(
            sanitise(documents(spark, letters)), "doc_id", "sanitised"
        )
    ]
    assert masked[:3] == [
        f"Write to mar* [TERM] at [EMAIL] about the {topic}."
        for topic in ("roof", "rent", "keys")
    ]
    assert masked[4:9] == ["Ask [TERM] on [PHONE] about the rent."] * 5
    assert masked[3:4] + masked[9:] == letters[3:4] + letters[9:]


def test_thresholds_and_taxonomy_are_configurable(spark, letters, no_broadcasts):
    # The village text lowers the disclosure of the email by "quixby" to log(3/4 * 209/3) / log(209/3) = 0.93.
    taxonomy = F.create_map(F.lit("marlowe"), F.lit("the"))
    policy = RedactionPolicy(
        max_disclosure=0.94,
        min_texts=2,
        generalise=lambda term: F.try_element_at(taxonomy, term),
    )
    masked = dict(
        collect_sorted_rows(
            sanitise(documents(spark, letters), policy), "doc_id", "sanitised"
        )
    )
    assert masked[0] == "Write to the Quixby at [EMAIL] about the roof."
    assert masked[4] == "Ask Zorvath on [PHONE] about the rent."


def test_masks_every_name_in_long_email_list(spark, letters):
    email_list = " ".join(f"to market{n} u{n}@b.cd" for n in range(10_000))
    masked = (
        sanitise(documents(spark, [email_list, *letters])).where("doc_id = 0").first()
    )
    assert masked.sanitised == " ".join(["to mar* [EMAIL]"] * 10_000)


def test_masks_name_regardless_of_distance_from_email(spark, letters):
    body = "ask about the rent " * 30
    templates = [
        "{} {} " + body,
        *("{} " + body + f"on day {n} " + "{}" for n in range(9)),
    ]
    texts = [template.format("Yarbeck", "yb@example.org") for template in templates] + [
        f"Ulvane {body} ul@example.org"
    ]
    masked = [
        text
        for _, text in collect_sorted_rows(
            sanitise(documents(spark, texts + letters)), "doc_id", "sanitised"
        )
    ]
    assert masked[:11] == [
        template.format("[TERM]", "[EMAIL]") for template in templates
    ] + [f"[TERM] {body} [EMAIL]"]


def test_disclosing_terms_match_brute_force(spark, no_broadcasts):
    rng = random.Random(2)
    texts = [
        [f"w{int(rng.paretovariate(0.7))}" for _ in range(40)]
        + [f"u{int(rng.paretovariate(0.7))}@b.cd" for _ in range(rng.randint(0, 3))]
        for _ in range(150)
    ]
    texts += [*texts[:10], ["u2@b.cd"]]
    inverted_index = {
        word: {n for n, text in enumerate(texts) if word in text}
        for word in set().union(*texts)
    }

    def compute_disclosure(entity: str, term: str) -> float:
        p_entity_given_term = len(inverted_index[entity] & inverted_index[term]) / len(
            inverted_index[term]
        )
        return 1 - math.log(p_entity_given_term) / math.log(
            len(inverted_index[entity]) / len(texts)
        )

    def mask_word(word: str, text: list[str]) -> str:
        discloses_pii = any(
            compute_disclosure(entity, word) > 0.7 for entity in text if "@" in entity
        )
        return "[EMAIL]" if "@" in word else "[TERM]" if discloses_pii else word

    policy = RedactionPolicy(
        max_disclosure=0.7, generalise=lambda _: F.lit(None).cast("string")
    )
    masked = collect_sorted_rows(
        sanitise(documents(spark, list(map(" ".join, texts))), policy),
        "doc_id",
        "sanitised",
    )
    assert [text.split() for _, text in masked] == [
        [mask_word(word, text) for word in text] for text in texts
    ]


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).isEmpty()


def test_query_finds_all_entities_without_python_udfs(spark, sample_dir):
    result_df = queries.personal_data_spans(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    texts = fetch_sql_rows(sample_dir, "SELECT doc_id, text FROM documents ORDER BY 1")
    for (doc_id, text), (actual_id, *counts, digest, spans, _) in zip(
        texts, collect_sorted_rows(result_df), strict=True
    ):
        expected = entities_by_definition(text)
        expected_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected
        )
        assert (actual_id, digest) == (
            doc_id,
            sha256(expected_spans.encode()).hexdigest(),
        )
        assert counts == [
            sum(kind == detector_kind for kind, *_ in expected)
            for detector_kind in REFERENCE_DETECTORS
        ]
        assert re.sub(r",term:\d+:\d+", "", spans) == expected_spans
