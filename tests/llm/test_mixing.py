"""Test mix targets against iterative redistribution and positions against numerical integration."""

from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from hazelake.llm import mixing, queries
from hazelake.session import session_settings
from tests.builders import make_df, values
from tests.llm.corpus import create_documents_df, edge_case_texts, read_stored_rows

SCHEDULE_SCHEMA = "source string, weights array<double>"


def redistribute_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = dict(zip(sorted_sources, cycle((5, 2, 1))))
    targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        over_cap = [
            source
            for source, weight in uncapped_weights.items()
            if scale * weight > 2 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            del uncapped_weights[source]


@pytest.mark.parametrize("odd", [False, True], ids=["sample", "odd rows"])
def test_sampled_size_per_source_is_close_to_target(spark, sample, tmp_path, odd):
    rows = read_stored_rows(sample, "documents", "doc_id", "text", "source")
    if odd:
        sources = cycle([None, "", "😀", "\uffff", "Z"])
        rows = [(*row[:2], source) for row, source in zip(rows, sources)]
        rows += 2 * [
            (i, text, f"odd {i % 5}") for i, text in enumerate(edge_case_texts(), 10**6)
        ]
        rows += [(None, "no id", "Z"), (-1, None, "wordless")]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    metadata_by_id = {
        id_: (source, len((text or "").encode().split())) for id_, text, source in rows
    }
    sizes_by_source = defaultdict(list)
    sampled_sizes = Counter()
    actual = queries.curriculum_mix(spark, str(tmp_path)).collect()
    assert Counter(row.doc_id for row in actual) == Counter(row[0] for row in rows)
    for row in actual:
        source, size = metadata_by_id[row.doc_id]
        assert row.size == size and row.taken in (0, size, 2 * size)
        sizes_by_source[source].append(size)
        sampled_sizes[source] += row.taken
    targets = redistribute_targets(
        {source: sum(sizes) for source, sizes in sizes_by_source.items()}
    )
    for row in actual:
        source, _ = metadata_by_id[row.doc_id]
        assert (row.source_size, row.target) == pytest.approx(
            (sum(sizes_by_source[source]), targets[source])
        )
        assert (
            abs(sampled_sizes[source] - row.target)
            <= max(sizes_by_source[source]) / 2 + 1e-6
        )


def test_mix_plan_is_independent_of_partitioning(spark, sample):
    expected = values(queries.curriculum_mix(spark, sample))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert values(queries.curriculum_mix(spark, sample)) == expected


def test_training_order_follows_schedules(spark):
    schedules = {
        "early": [4.0, 0.0, 0.0],
        "flat": [1.0, 1.0],
        "late": [0.0, 0.0, 1.0, 4.0],
    }
    documents_df = create_documents_df(
        spark, [(i, "word", source) for i in range(600) for source in schedules]
    )
    plan_df = mixing.plan_mix(
        documents_df, make_df(spark, SCHEDULE_SCHEMA, schedules.items()), lit(1), 1.5, 2
    )
    times = np.linspace(0, 1, 6001)
    for source, weights in schedules.items():
        cumulative_weight = np.cumsum(
            np.interp(times, np.linspace(0, 1, len(weights)), weights)
        )
        positions_df = plan_df.filter(col("row.source") == source).select(
            explode("positions").alias("at")
        )
        cdf_values = np.interp(
            values(positions_df, "at"), times, cumulative_weight / cumulative_weight[-1]
        )
        assert cdf_values == pytest.approx((np.arange(900) + 0.5) / 900, abs=2e-3)

    ordered_df = mixing.expand_in_training_order(plan_df)
    sources = [row.source for row in ordered_df.collect()]
    assert ordered_df.columns == documents_df.columns and len(sources) == 2700
    assert "late" not in sources[:900] and "early" not in sources[-900:]


def test_skips_unweighted_sources_and_caps_repeats(spark):
    documents_df = create_documents_df(
        spark, [(1, "a b", "wanted"), (2, "c", "muted"), (3, "d", "unlisted")]
    )
    schedules_df = make_df(
        spark, SCHEDULE_SCHEMA, [("wanted", [1.0, 1.0]), ("muted", [0.0, 0.0])]
    )
    plan_df = mixing.plan_mix(
        documents_df, schedules_df, mixing.word_count(col("text")), 10, 3
    )
    repeats_df = plan_df.select("row.doc_id", "target", F.size("positions"))
    assert values(repeats_df) == [(1, 6.0, 3), (2, 0.0, 0), (3, 0.0, 0)]


def test_rejects_negative_weight(spark):
    schedules_df = make_df(spark, SCHEDULE_SCHEMA, [("web", [1.0, -1.0])])
    with pytest.raises(Exception, match="two or more weights"):
        mixing.plan_mix(
            create_documents_df(spark, [(1, "a", "web")]), schedules_df, lit(1)
        )
