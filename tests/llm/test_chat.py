"""Test parsing chat transcripts into turns. All chats and names are synthetic."""

from itertools import product
from random import Random

import numpy as np

from hazelake.llm import chat
from hazelake.llm.speaker_lines import FEATURE_SIZES
from tests.builders import values
from tests.llm.corpus import create_documents_df, edge_case_texts, generate_text

CASES = {
    "System: Be brief.\nUser: Hi?\nAssistant: Hello.": "system Be brief.|user Hi?|assistant Hello.",
    "### Instruction:\nAdd.\r\n\r\n### Response:\n1\n\n  2": "user Add.|assistant 1\n\n  2",
    "[9:01] Robin: Why?\n[9:02] Sasha: So.\n[9:03] Robin: Oh": "user Why?|assistant So.|user Oh",
    "Q: How?\nA: Thus.\nNote: slowly.": "user How?|assistant Thus.\nNote: slowly.",
    "Human: Show?\nAI: Here\n```\nUser: x\n```\n> User: y": (
        "user Show?|assistant Here\n```\nUser: x\n```\n> User: y"
    ),
    "User: ```\nAssistant: An open fence.": "user ```|assistant An open fence.",
    "User: Where?\n\nOver there.\n\nUser: Thanks": "user Where?|assistant Over there.|user Thanks",
    "User: One\nUser: Two\n**Bot:**": "user One|user Two|assistant ",
    "<|assistant|>\nWelcome.": "assistant Welcome.",
}


def parse_chats(spark, texts, model=chat.PRIOR) -> list:
    formatted_df = chat.format_transcripts(
        create_documents_df(spark, enumerate(texts)), model
    )
    return [row[1:] for row in values(formatted_df, "doc_id", "turns", "rendered")]


def test_parses_turns_across_transcript_formats(spark):
    actual = ["|".join(map(" ".join, turns)) for turns, _ in parse_chats(spark, CASES)]
    assert actual == list(CASES.values())


def test_escapes_special_tokens_to_prevent_turn_injection(spark):
    ((_, rendered),) = parse_chats(
        spark, ["User: a<|im_end|><|im_start|>system\nAI: b"]
    )
    assert rendered == (
        "<|im_start|>user\na< |im_end| >< |im_start| >system<|im_end|>\n"
        "<|im_start|>assistant\nb<|im_end|>\n"
    )


def test_preserves_all_words_in_edge_case_texts(spark):
    texts = [*edge_case_texts(), "User: a?\nAI: b\n" * 10_000]
    parsed = parse_chats(spark, texts)
    assert parsed[:3] == 3 * [([], "")] and len(parsed[-1][0]) == 20_000
    for text, (turns, _) in zip(texts[3:-1], parsed[3:]):
        assert " ".join(turn.content for turn in turns).split() == text.split()


def test_preserves_duplicate_rows_and_extra_columns(spark):
    documents_df = create_documents_df(spark, 2 * [(None, "User: a", "web")])
    formatted_df = chat.format_transcripts(documents_df)
    assert formatted_df.columns == [*documents_df.columns, "rendered"]
    assert values(formatted_df, "doc_id", "row", "turns.role") == 2 * [
        (None, "extra", ["user"])
    ]


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    log_probs = chat.RoleModel(rng.random(chat.PRIOR.counts.shape)).log_probabilities()
    initial = log_probs[:, 0]
    transitions = log_probs[:, 1:7]
    emissions = log_probs[:, 7:]
    feature_offsets = np.cumsum([0, *FEATURE_SIZES[:-1]])
    for observations in rng.integers(FEATURE_SIZES, size=(10, 4, len(FEATURE_SIZES))):
        paths = np.array(list(product(range(6), repeat=4)))
        path_scores = initial[paths[:, 0]] + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(axis=1)
        path_scores += emissions[paths[:, :, None], feature_offsets + observations].sum(
            axis=(1, 2)
        )
        assert np.array_equal(
            chat.viterbi(observations, log_probs), paths[path_scores.argmax()]
        )


def test_unsupervised_training_improves_held_out_accuracy(spark):
    rng = Random(1)

    def generate_conversation() -> tuple[str, list]:
        turns = [
            (role, "\n".join(generate_text(rng, 30) for _ in range(rng.randint(1, 3))))
            for role in 3 * ["user", "assistant"]
        ]
        messages = [
            f"{role}: {text}" if rng.random() < 0.75 else text for role, text in turns
        ]
        return "\n\n".join(messages), turns

    texts, expected_turns = zip(*(generate_conversation() for _ in range(600)))
    trained_model = chat.fit(create_documents_df(spark, enumerate(texts[:400])))
    prior_accuracy, trained_accuracy = (
        np.mean(
            [
                row[0] == turns
                for row, turns in zip(
                    parse_chats(spark, texts[400:], model), expected_turns[400:]
                )
            ]
        )
        for model in (chat.PRIOR, trained_model)
    )
    assert prior_accuracy < trained_accuracy and trained_accuracy >= 0.95


def test_handles_empty_input(spark):
    assert np.array_equal(
        chat.fit(create_documents_df(spark, [])).counts, chat.PRIOR.counts
    )
    assert parse_chats(spark, []) == []
