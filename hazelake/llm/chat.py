"""Parse raw chat transcripts into canonical turns with a line-level hidden Markov model.

A line's hidden state combines a role with whether the line starts or continues a turn. Speaker
markers are strong evidence, but not the only signal. Because roles tend to alternate, the Viterbi
path also recovers turns with a missing marker, and keeps a line such as "Note:" within its turn.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    regexp_replace,
    transform,
)

from hazelake.llm.speaker_lines import FEATURE_SIZES, ROLES, STRAY, observe, parse_lines

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# State 2 * role starts a turn for that role, and state 2 * role + 1 continues it.
_N_STATES = 2 * len(ROLES)
# Prior pseudocounts, one row per state.
_INITIAL_COUNTS = [[25], [0], [70], [0], [5], [0]]
_TRANSITION_COUNTS = [
    *2 * [[0.5, 45, 50, 0, 4.5, 0]],
    *2 * [[0.5, 0, 0.5, 39, 60, 0]],
    *2 * [[0.5, 0, 34, 0, 0.5, 65]],
]
_EMISSION_COUNTS = [
    # Marker (3 role aliases, 2 speakers, stray, none); follows a blank line; is a question; length bin.
    [90, 1e-3, 1e-3, 0.1, 0.1, 1, 3, 30, 70, 98, 2, 30, 40, 30],
    [0.01, 0.01, 0.01, 0.1, 0.1, 3, 97, 80, 20, 98, 2, 30, 40, 30],
    [1e-3, 70, 1e-3, 20, 0.1, 1, 8, 30, 70, 55, 45, 35, 45, 20],
    [0.01, 0.01, 0.01, 0.1, 0.1, 3, 97, 85, 15, 75, 25, 35, 45, 20],
    [1e-3, 1e-3, 70, 0.1, 20, 1, 8, 30, 70, 93, 7, 20, 40, 40],
    [0.01, 0.01, 0.01, 0.1, 0.1, 3, 97, 75, 25, 95, 5, 20, 40, 40],
]
# Column offset of each distribution in the count matrix: initial, transition, then each feature.
_COLUMN_OFFSETS = np.cumsum([0, 1, _N_STATES, *FEATURE_SIZES])
_TURN_TYPE = pa.struct([("role", pa.string()), ("content", pa.string())])


@dataclass(frozen=True)
class RoleModel:
    """HMM parameters, stored as initial, transition and emission counts for each state."""

    counts: np.ndarray

    def log_probabilities(self) -> np.ndarray:
        """Normalise each distribution's counts and return them as log-probabilities."""
        initial, *conditionals = np.split(self.counts, _COLUMN_OFFSETS[1:-1], axis=1)
        probs = [
            initial / initial.sum(),
            *(part / part.sum(axis=1, keepdims=True) for part in conditionals),
        ]
        with np.errstate(divide="ignore"):
            return np.log(np.hstack(probs))


PRIOR = RoleModel(np.hstack([_INITIAL_COUNTS, _TRANSITION_COUNTS, _EMISSION_COUNTS]))


def fit(
    transcripts_df: DataFrame, text_column: str = "text", passes: int = 2
) -> RoleModel:
    """Fit the model to the transcripts with unsupervised Viterbi training.

    Each pass decodes every transcript and adds the observed counts to the prior. Each task returns
    one small table of counts. Empty input leaves the prior unchanged.
    """
    model = PRIOR
    texts_df = transcripts_df.select(_sanitize_text(text_column).alias("text"))
    for _ in range(passes):
        partial_counts_df = texts_df.mapInArrow(
            partial(_accumulate_counts, model=model), "cell long, count long"
        )
        counts = PRIOR.counts.copy()
        for cell, count in partial_counts_df.groupBy("cell").sum("count").collect():
            counts.flat[cell] += count
        model = RoleModel(counts)
    return model


def format_transcripts(
    transcripts_df: DataFrame, model: RoleModel = PRIOR, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``turns`` (``role`` and ``content`` structs) and ``rendered`` (ChatML text).

    Each row holds a full transcript and is parsed independently, without a shuffle. Only the markers
    that start turns and the whitespace around turns are removed; line endings are normalised to LF.
    Ties between paths resolve to the lower state index. Null or blank text has no turns and renders
    as an empty string. Other columns and duplicate rows pass through.
    """
    log_probs = model.log_probabilities()

    def parse(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_turns(text.as_py(), log_probs) for text in texts],
            pa.list_(_TURN_TYPE),
        )

    turns = arrow_udf(parse, "array<struct<role:string,content:string>>")(
        _sanitize_text(text_column)
    )
    return transcripts_df.withColumn("turns", turns).withColumn(
        "rendered", render_chatml(col("turns"))
    )


def render_chatml(turns: Column) -> Column:
    """Render turns as ChatML, escaping control tokens in the content to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        content = regexp_replace(
            turn["content"], r"<\|(im_start|im_end)\|>", "< |$1| >"
        )
        parts = (
            lit(TURN_START),
            turn["role"],
            lit("\n"),
            content,
            lit(f"{TURN_END}\n"),
        )
        return concat_ws("", *parts)

    return array_join(transform(turns, render_turn), "")


def viterbi(observations: np.ndarray, log_probs: np.ndarray) -> np.ndarray:
    """Return the most likely state sequence given line features and model log-probabilities."""
    path = np.zeros(len(observations), np.int64)
    if not len(observations):
        return path
    emissions = sum(
        log_probs.T[offset + values]
        for offset, values in zip(_COLUMN_OFFSETS[2:], observations.T)
    )
    transitions = log_probs[:, _COLUMN_OFFSETS[1] : _COLUMN_OFFSETS[2]]
    backpointers = np.zeros((len(observations), _N_STATES), np.int8)
    best_scores = log_probs[:, 0] + emissions[0]
    for t in range(1, len(observations)):
        path_scores = best_scores[:, None] + transitions
        backpointers[t], best_scores = (
            path_scores.argmax(axis=0),
            path_scores.max(axis=0) + emissions[t],
        )
    path[-1] = best_scores.argmax()
    for t in range(len(observations) - 1, 0, -1):
        path[t - 1] = backpointers[t, path[t]]
    return path


def _parse_turns(transcript: str, log_probs: np.ndarray) -> list[dict[str, str]]:
    lines = parse_lines(transcript)
    observations = observe(lines)
    turns: list[tuple[str, list[str]]] = []
    for line, marker, state in zip(
        lines, observations[:, 0], viterbi(observations, log_probs)
    ):
        if state % 2:
            turns[-1][1].extend((line.gap, line.text))
        else:
            turns.append(
                (ROLES[state // 2], [line.text if marker == STRAY else line.body])
            )
    return [{"role": role, "content": "".join(parts).strip()} for role, parts in turns]


def _accumulate_counts(
    batches: Iterator[pa.RecordBatch], model: RoleModel
) -> Iterator[pa.RecordBatch]:
    log_probs = model.log_probabilities()
    counts = np.zeros(model.counts.shape, np.int64)
    for batch in batches:
        for text in batch["text"]:
            observations = observe(parse_lines(text.as_py()))
            path = viterbi(observations, log_probs)
            counts[path[:1], 0] += 1
            np.add.at(counts, (path[:-1], _COLUMN_OFFSETS[1] + path[1:]), 1)
            np.add.at(counts, (path[:, None], _COLUMN_OFFSETS[2:-1] + observations), 1)
    yield pa.record_batch({"cell": np.arange(counts.size), "count": counts.ravel()})


def _sanitize_text(text_column: str) -> Column:
    return make_valid_utf8(coalesce(col(text_column), lit("")))
