"""Test each pipeline stage on sample data with injected duplicates, corrupt text and edge cases."""

from collections import Counter
from pathlib import Path

from tokenizers import Tokenizer

import corpus_pipeline
from hazelake.llm.staging import stage
from tests.builders import make_df, values
from tests.llm.corpus import create_documents_df, edge_case_texts, read_stored_rows


def write_tables(spark, folder: Path, rows: list[tuple], labels: list[tuple]) -> str:
    create_documents_df(spark, rows).write.parquet(str(folder / "documents.parquet"))
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


def test_stages_filter_deduplicate_mix_and_encode(
    spark, sample, tokenizer_dir, tmp_path
):
    rows = read_stored_rows(sample, "documents", "doc_id", "text", "source")
    labels = read_stored_rows(sample, "labels", "doc_id", "quality")
    clean_ids = {doc_id for doc_id, quality in labels if quality}
    original_id, text, _ = max(
        (row for row in rows if row[0] in clean_ids), key=lambda row: len(row[1])
    )
    # Inject an exact duplicate, a near-duplicate and a deliberately corrupted document.
    duplicate_id = 10**7
    near_duplicate_id = 10**7 + 1
    corrupted_id = 10**7 + 2
    rows += [
        (duplicate_id, text, None),
        (near_duplicate_id, text + " the", None),
        (original_id, text, None),
    ]
    rows += [
        (corrupted_id, text.replace(" ", "### "), None),
        *enumerate(edge_case_texts(), 10**6),
    ]
    folder = write_tables(spark, tmp_path, rows, labels)

    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], folder)))
    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs[:-1])
    _, filtered, deduplicated, mixed, encoded = (
        Counter(values(df, "doc_id")) for df in stage_dfs
    )

    assert corrupted_id not in filtered and len(
        clean_ids - set(filtered)
    ) <= 0.01 * len(clean_ids)
    assert (
        filtered[duplicate_id] == filtered[near_duplicate_id] == 1
        and filtered[original_id] == 2
    )
    assert deduplicated < filtered and set(deduplicated.values()) == {1}
    assert duplicate_id not in deduplicated and near_duplicate_id not in deduplicated
    assert set(mixed) <= set(deduplicated) and set(mixed.values()) == {1, 2}
    assert encoded == mixed
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    texts = values(stage_dfs[3], "doc_id", "text")
    expected_token_counts = [
        (doc_id, len(tokenizer.encode(text))) for doc_id, text in texts
    ]
    assert values(stage_dfs[4], "doc_id", "n_tokens") == expected_token_counts


def test_handles_empty_input(spark, tmp_path):
    result_df = corpus_pipeline.run_pipeline(
        spark, write_tables(spark, tmp_path, [], [])
    )
    assert result_df.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert result_df.collect() == []
