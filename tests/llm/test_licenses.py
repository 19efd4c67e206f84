"""Test license detection against a regex reference implementation. All notices are synthetic."""

import re
from random import Random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hazelake.llm import licenses, queries
from hazelake.llm.licenses import Signature
from tests.builders import values
from tests.llm.corpus import (
    create_documents_df,
    edge_case_texts,
    get_executed_plan,
    read_stored_rows,
)

SIGNATURES = licenses.get_standard_signatures()
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
NOTICES = {
    "/* SPDX-License-Identifier: MIT-0 */": ["mit-0"],
    "Permission is hereby granted, free of charge, to any\n# person obtaining a copy of this "
    "software": ["mit"],
    "under the GNU Lesser General Public License": ["lgpl"],
    "GNU Affero General Public License, version 3; Apache License 2.0": [
        "agpl",
        "apache",
    ],
    "See https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial": ["cc-by-nc"],
    "Unauthorized copying of this file, via any medium, is strictly prohibited": [
        "proprietary"
    ],
    "Tous droits réservés.": ["all-rights-reserved"],
    "Er kam mit dem Zug; the general public was admitted. Permit license plates.": [],
    "mİt license or mit licenseé": [],
}


def tokenize_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(licenses.WORD_PATTERN, lowercased)


def rule_to_regex(rule: Signature) -> str:
    return rule.pattern.lower().replace(" ~", "(?: [^ ]+){0,6}?")


def expected_base_columns(doc_id: int, text: str | None) -> tuple:
    words = tokenize_words(text)
    matches = [
        (pos, label)
        for pos in range(len(words))
        for phrase, label in PHRASES.items()
        if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
    ]
    first_pos, last_pos = (matches[0][0], matches[-1][0]) if matches else (None, None)
    return (
        doc_id,
        len(words),
        len(matches),
        first_pos,
        last_pos,
        ",".join(sorted({m[1] for m in matches})),
    )


def test_base_phrases_match_reference_on_sample_and_edge_cases(spark, sample, tmp_path):
    extra_texts = [
        *edge_case_texts(),
        *NOTICES,
        "MIT\n--License " * 30_000,
        "mit_license mit mit license",
    ]
    rows = read_stored_rows(sample, "documents", "doc_id", "text") + 2 * list(
        enumerate(extra_texts, 10**6)
    )
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    notices_df = queries.license_notices(spark, str(tmp_path))
    actual = values(notices_df)
    assert [row[:6] for row in actual] == sorted(
        expected_base_columns(*row) for row in rows
    )
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) <= {"", *labels.split(",")}
        assert 0 <= score <= 1 and bool(score) == bool(labels)
    assert not any(
        operator in get_executed_plan(notices_df)
        for operator in ("Python", "Arrow", "RDD", "Exchange")
    )


def test_assigns_only_expected_labels(spark):
    detections_df = licenses.detect_licenses(
        create_documents_df(spark, enumerate(NOTICES)), SIGNATURES
    )
    assert values(detections_df, "doc_id", "labels") == list(
        enumerate(NOTICES.values())
    )


def test_detections_match_brute_force_without_keyword_prefilter(spark):
    rng, kinds = Random(0), list(licenses.CONFIDENCE)
    fragments = "gnu,lesser,general public license,version 2,mit,license,cc by,nc,sa,4 0,x".split(
        ","
    )
    texts = [" ".join(rng.choices(fragments, k=60)) for _ in range(40)]

    def detect_with_regex(text: str) -> list[tuple]:
        hits = [
            (
                start := text.count(" ", 0, match.start()),
                start + match[1].count(" "),
                rule_index,
            )
            for rule_index, rule in enumerate(SIGNATURES)
            for match in re.finditer(
                f"(?<![^ ])(?=({rule_to_regex(rule)})(?![^ ]))", text
            )
        ]
        return sorted(
            (*hit, any(suppresses(other, hit) for other in hits)) for hit in hits
        )

    def suppresses(other: tuple, hit: tuple) -> bool:
        other_span, hit_span = (
            set(range(start, end + 1)) for start, end, _ in (other, hit)
        )
        priority_diff = kinds.index(SIGNATURES[other[2]].kind) - kinds.index(
            SIGNATURES[hit[2]].kind
        )
        if priority_diff:
            return priority_diff > 0 and bool(other_span & hit_span)
        return other_span > hit_span or (other_span == hit_span and other[2] < hit[2])

    detections_df = licenses.detect_licenses(
        create_documents_df(spark, enumerate(texts)), SIGNATURES
    )
    for doc_id, detections in values(detections_df, "doc_id", "detections"):
        assert [(*hit[:3], hit.suppressed) for hit in detections] == detect_with_regex(
            texts[doc_id]
        )


def test_keyword_prefilter_has_no_false_negatives():
    assert len({rule.pattern for rule in SIGNATURES}) == len(SIGNATURES) > 250
    for rule in SIGNATURES:

        @settings(
            max_examples=8, database=None, suppress_health_check=list(HealthCheck)
        )
        @given(st.from_regex(rule_to_regex(rule), fullmatch=True))
        def assert_contains_keywords(match):
            assert set(rule.keywords) <= set(match.split(" "))

        assert_contains_keywords()


def test_rejects_signature_without_keyword():
    with pytest.raises(ValueError, match="not a signature"):
        Signature("mit", "name", "mit license")


def test_handles_empty_input(spark):
    assert (
        licenses.detect_licenses(create_documents_df(spark, []), SIGNATURES).collect()
        == []
    )
