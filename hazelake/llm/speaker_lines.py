"""Transcript parsing: speaker markers and other per-line features."""

import re
from collections import Counter
from typing import NamedTuple

import numpy as np

ROLES = ("system", "user", "assistant")
# Common aliases for each role, in the order of ROLES.
_ALIASES = (
    "system, sys, context, developer, instructions, système, sistema",
    "user, human, q, question, customer, client, me, prompt, prompter, instruction, input, "
    "student, usuario, utilisateur, nutzer, benutzer, frage",
    "assistant, ai, a, answer, agent, bot, chatbot, gpt, model, response, reply, output, "
    "support, tutor, asistente, assistent, antwort, réponse",
)
_ROLE_BY_ALIAS = {
    name: role for role, names in enumerate(_ALIASES) for name in names.split(", ")
}

_NAME = r"([^\W\d_][\w.'-]{0,23}(?: [\w.'-]{1,16})?)"
# Matches an optional timestamp, then "### Name:", "**Name:**", "[Name]", "<|name|>" or "Name:".
_SPEAKER_MARKER = re.compile(
    r"(?:[\[(]?\d{1,2}:\d\d(?::\d\d)?[\])]? )?"
    rf"(?:\#{{1,4}} {_NAME}(?::|$)|\*\*{_NAME}(?::\*\*|\*\*:)"
    rf"|\[{_NAME}\]:?|<\|?{_NAME}\|?>|{_NAME} ?:)"
    r"(?:[ \t]|$)"
)
_LINE_END = re.compile(r"\r\n?|\n")

# Marker types. Values 0-2 are known role aliases. FIRST_PARTY and SECOND_PARTY are unknown names
# inferred to be the two participants. Any other label, such as "Note:", is STRAY.
FIRST_PARTY = 3
SECOND_PARTY = 4
STRAY = 5
UNMARKED = 6
# Cardinality of each feature: marker type, follows a blank line, ends with "?", length class.
FEATURE_SIZES = (7, 2, 2, 3)
_LENGTH_CLASSES = (40, 160)


class Line(NamedTuple):
    """A non-blank line. ``gap`` holds the line breaks and blank lines that precede it."""

    gap: str
    text: str
    speaker: str | None
    body: str


def parse_lines(transcript: str) -> list[Line]:
    """Parse a transcript into lines. Indented, quoted and code-fenced lines have no speaker."""
    raw_lines = _LINE_END.split(transcript)
    remaining_fences = sum(text.startswith("```") for text in raw_lines)
    lines, gap, in_code_block = [], "\n\n", False
    for text in raw_lines:
        if not text.strip():
            gap += text + "\n"
            continue
        marker = None if in_code_block else _SPEAKER_MARKER.match(text)
        if marker:
            lines.append(
                Line(gap, text, marker[marker.lastindex].lower(), text[marker.end() :])
            )
        else:
            lines.append(Line(gap, text, None, text))
        remaining_fences -= text.startswith("```")
        if lines[-1].body.startswith("```") and lines[-1].body.count("```") == 1:
            # Ignore an unclosed fence so that later speaker markers are still detected.
            in_code_block = not in_code_block and remaining_fences > 0
        gap = "\n"
    return lines


def observe(lines: list[Line]) -> np.ndarray:
    """Return a feature matrix with one row per line."""
    marker_types = {
        None: UNMARKED,
        **_assign_unknown_speakers([line.speaker for line in lines if line.speaker]),
    }
    features = [
        (
            _ROLE_BY_ALIAS.get(line.speaker, marker_types.get(line.speaker, STRAY)),
            line.gap != "\n",
            line.body.rstrip().endswith("?"),
            sum(len(line.body) > threshold for threshold in _LENGTH_CLASSES),
        )
        for line in lines
    ]
    return np.array(features, np.int8).reshape(len(lines), len(FEATURE_SIZES))


def _assign_unknown_speakers(speakers: list[str]) -> dict[str, int]:
    """Map the most frequent unknown names, in order of appearance, to parties with no alias."""
    roles = {_ROLE_BY_ALIAS.get(speaker) for speaker in speakers}
    missing = [
        party
        for role, party in ((1, FIRST_PARTY), (2, SECOND_PARTY))
        if role not in roles
    ]
    unknown_counts = Counter(
        speaker for speaker in speakers if speaker not in _ROLE_BY_ALIAS
    )
    most_frequent = dict(unknown_counts.most_common(len(missing)))
    return dict(
        zip(
            (speaker for speaker in unknown_counts if speaker in most_frequent), missing
        )
    )
