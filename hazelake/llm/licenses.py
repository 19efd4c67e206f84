"""License notice detection with ordered signature rules, using only built-in Spark functions.

Text is tokenized into lowercase words, so case, punctuation, comment markers and line breaks are
ignored. A keyword prefilter runs each rule's regex only on texts that contain all of its keywords,
so most texts need no rule evaluation. When detections overlap, the higher-priority or wider one
suppresses the other: "general public license" inside "lesser general public license" does not count
as the GPL.

The scan runs as a single narrow stage, in time linear in the text length.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from importlib.resources import files
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    exists,
    expr,
    flatten,
    forall,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Confidence for each kind of evidence, ordered from lowest to highest priority.
CONFIDENCE = {"hint": 0.3, "name": 0.6, "version": 0.8, "text": 0.9, "tag": 0.99}

_KEYWORD = re.compile(r"\b[0-9]*[A-Z][A-Z0-9]*\b")
_GAP = "(?: [^<]+){0,6}?"


@dataclass(frozen=True)
class Signature:
    """A detection rule, defined as a regex over lowercase words separated by single spaces.

    Uppercase words in the pattern are keywords and must appear as whole words in every match.
    `` ~`` is a wildcard for up to six words. Matches start and end on word boundaries.
    """

    label: str
    kind: str
    pattern: str

    def __post_init__(self) -> None:
        reserved_chars = set("\\'<>") & set(self.label + self.pattern)
        if self.kind not in CONFIDENCE or not self.keywords or reserved_chars:
            raise ValueError(f"not a signature: {self}")

    @property
    def keywords(self) -> list[str]:
        """The words required for the regex to match."""
        return [word.lower() for word in _KEYWORD.findall(self.pattern)]

    @property
    def expression(self) -> str:
        """The regex for text in which each word is prefixed with its index, as in ``<0>mit<1>``.

        The indexes give each match's start and end. The lookahead allows overlapping matches.
        """
        word_regex = (
            self.pattern.lower().replace(" ~", _GAP).replace(" ", "(?:<[0-9]+>)")
        )
        return f"<(?=([0-9]+>(?:{word_regex}))(?![^<]))"


def get_standard_signatures() -> list[Signature]:
    """Load the bundled signature rules in file order."""
    rules, label = [], ""
    for line in (
        (files(__package__) / "license_signatures.txt").read_text("utf-8").splitlines()
    ):
        if line.startswith("["):
            label = line.strip("[]")
        elif line and not line.startswith("#"):
            rules.append(Signature(label, *line.split(maxsplit=1)))
    return rules


def detect_licenses(
    documents: DataFrame,
    signatures: Sequence[Signature],
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_words``, ``detections``, ``labels`` and ``score`` for each row.

    Each detection has zero-based ``first_word`` and ``last_word``, ``rule`` (an index into
    ``signatures``), ``label``, ``priority``, ``confidence`` and ``suppressed``. A detection is
    suppressed if a higher-priority one overlaps it or an equal-priority one contains it; if both
    span and priority are equal, the earlier rule wins. ``labels`` holds the sorted, distinct labels
    of unsuppressed detections. ``score`` is the probability that at least one of their rules is
    correct, or 0 if there are none.

    Null text is treated as empty. Rows are scanned independently, regardless of id. Other columns
    are ignored, and empty input returns no rows.
    """
    lowercase_text = translate(
        coalesce(text_column, lit("")), ascii_uppercase, ascii_lowercase
    )

    def scan_words(words: Column) -> Column:
        detections = _evaluate_once(
            _prefilter_rules(words, signatures),
            lambda rules: _match_rules(words, rules),
        )
        return struct(
            size(words).cast("long").alias("n_words"), detections.alias("detections")
        )

    # A generator expression is evaluated once, however often its output is referenced downstream.
    scan_result = inline(
        array(
            _evaluate_once(
                regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0), scan_words
            )
        )
    )
    scanned_df = documents.select(col(id_column).alias("id"), scan_result)
    unsuppressed = F.filter("detections", lambda d: ~d["suppressed"])
    matched_rules = array_distinct(
        transform(unsuppressed, lambda d: struct(d.rule, d.confidence))
    )
    p_all_wrong = aggregate(
        matched_rules, lit(1.0), lambda acc, rule: acc * (1 - rule["confidence"])
    )
    return scanned_df.select(
        col("id").alias(id_column),
        "n_words",
        "detections",
        sort_array(array_distinct(unsuppressed["label"])).alias("labels"),
        (1 - p_all_wrong).alias("score"),
    )


def _prefilter_rules(words: Column, signatures: Sequence[Signature]) -> Column:
    """Return the rules whose keywords all appear in ``words``."""
    rule_literals = (
        f"""named_struct(
            'rule', {index}, 'label', '{rule.label}', 'expression', '{rule.expression}',
            'priority', {list(CONFIDENCE).index(rule.kind)}, 'confidence', {CONFIDENCE[rule.kind]}D,
            'keywords', split('{" ".join(rule.keywords)}', ' '))"""
        for index, rule in enumerate(signatures)
    )
    rules = expr(f"array({', '.join(rule_literals)})")
    keywords = sorted({keyword for rule in signatures for keyword in rule.keywords})

    def filter_rules(found_keywords: Column) -> Column:
        def has_keywords(rule: Column) -> Column:
            return forall(
                rule["keywords"],
                lambda keyword: array_contains(found_keywords, keyword),
            )

        return when(size(found_keywords) > 0, F.filter(rules, has_keywords)).otherwise(
            array()
        )

    return _evaluate_once(
        array_intersect(words, split(lit(" ".join(keywords)), " ")), filter_rules
    )


def _match_rules(words: Column, rules: Column) -> Column:
    def find_matches(text: Column, rule: Column) -> Column:
        def to_detection(match: Column) -> Column:
            last_word = substring_index(substring_index(match, "<", -1), ">", 1)
            return struct(
                substring_index(match, ">", 1).cast("long").alias("first_word"),
                last_word.cast("long").alias("last_word"),
                *(
                    rule[name].alias(name)
                    for name in ("rule", "label", "priority", "confidence")
                ),
            )

        return transform(regexp_extract_all(text, rule["expression"], 1), to_detection)

    indexed_words = transform(
        words, lambda word, index: concat(lit("<"), index, lit(">"), word)
    )
    by_rule = _evaluate_once(
        array_join(indexed_words, ""),
        lambda text: transform(rules, lambda rule: find_matches(text, rule)),
    )
    return when(size(rules) > 0, _evaluate_once(by_rule, _resolve_overlaps)).otherwise(
        array()
    )


def _resolve_overlaps(by_rule: Column) -> Column:
    """Sort the detections from all rules by position and flag the suppressed ones."""
    n_rules = size(F.filter(by_rule, lambda matches: size(matches) > 0))

    def flag_suppressed(detections: Column, radius: Column) -> Column:
        def flag_detection(detection: Column, index: Column) -> Column:
            neighbors = sequence(greatest(index - radius, lit(0)), index + radius)
            is_suppressed = exists(
                neighbors, lambda i: _suppresses(get(detections, i), detection)
            )
            return detection.withField(
                "suppressed", coalesce(is_suppressed, lit(False))
            )

        return transform(detections, flag_detection)

    def resolve_sorted(detections: Column) -> Column:
        # A rule matches at most once per start word, which bounds the index gap between overlaps.
        max_span = array_max(
            transform(detections, lambda d: d.last_word - d.first_word + 1)
        )
        radius = least(max_span * n_rules, size(detections)).cast("int")
        return _evaluate_once(
            radius, lambda radius: flag_suppressed(detections, radius)
        )

    return _evaluate_once(sort_array(flatten(by_rule)), resolve_sorted)


def _suppresses(other: Column, detection: Column) -> Column:
    overlaps = (other.first_word <= detection.last_word) & (
        detection.first_word <= other.last_word
    )
    contains = (other.first_word <= detection.first_word) & (
        detection.last_word <= other.last_word
    )
    is_wider = (
        other.last_word - other.first_word > detection.last_word - detection.first_word
    )
    wins_tie = (
        (other.priority == detection.priority)
        & contains
        & (is_wider | (other.rule < detection.rule))
    )
    return (overlaps & (other.priority > detection.priority)) | wins_tie


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and apply ``func``. Spark might inline a named column into a loop."""
    return transform(array(value), lambda bound: func(bound))[0]
