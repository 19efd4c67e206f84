"""Tests for loading, aggregating and repairing the star schema."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from hazelake import Lake, Snapshot, schemas
from hazelake.analytics.audits import count_constraint_violations
from hazelake.operators import facts
from hazelake.operators.rules import ROW_KEY
from hazelake.plans import repair
from hazelake.plans.rollup import DailyRollup
from tests.builders import (
    POLLUTANT_ROWS,
    make_fact,
    make_df,
    make_measurement,
    make_star,
    values,
)


def silver(spark, *rows):
    return make_df(spark, schemas.MEASUREMENT, rows)


def get_constraint_violations(lake: Lake) -> list:
    return values(count_constraint_violations(lake.read).filter("n_violations > 0"))


def test_setup_is_idempotent_and_tables_are_queryable(spark, lake):
    lake.set_up()
    lake.set_up()
    lake.register_views(prefix="new_")
    assert values(spark.sql("SELECT * FROM new_dim_pollutant")) == POLLUTANT_ROWS
    for name, schema in {**schemas.STAR_TABLES, **schemas.LOG_TABLES}.items():
        assert spark.table(f"new_{name}").schema == schema


def test_seeding_preserves_modified_pollutant(spark, lake):
    modified_row = (1, "P2", "fine dust", Decimal(10))
    lake.dim_pollutant.append(make_df(spark, schemas.DIM_POLLUTANT, [modified_row]))
    lake.seed_pollutants()
    stored_row, *seeded_rows = values(lake.dim_pollutant.read())
    assert stored_row == modified_row and [row[:2] for row in seeded_rows] == [
        (2, "P0"),
        (3, "P1"),
    ]


def test_fact_with_missing_dimension_raises(spark, lake):
    with pytest.raises(PySparkException, match="load the dimensions first"):
        facts.to_facts(silver(spark, make_measurement(1)), lake.star()).collect()


def test_rollup_merge_is_idempotent(spark, tmp_path):
    star = make_star(spark, [make_fact(10), make_fact(7, place=2, measurement_id=2)])
    loaded_row = make_measurement(1)
    late_row = make_measurement(3, 0.5, location_id=1)
    new_location_row = make_measurement(4)
    rollup = DailyRollup(spark, str(tmp_path / "rollup"))
    rollup.add_facts(star)
    for _ in range(2):
        rollup.merge(
            silver(spark, loaded_row, late_row, new_location_row), star, load_number=1
        )
        assert values(
            rollup.changes(1), "location_id", "n_facts", "value_sum", "change"
        ) == [
            (1, 2, Decimal("10.5"), "updated"),
            (2, 1, 7, "kept"),
            (1000, 1, 10, "inserted"),
        ]


def test_repair_is_lossless_and_idempotent(spark, hostile_dir, tmp_path):
    snapshot = Snapshot(spark, hostile_dir)
    star = snapshot.star()
    quality_log_df = snapshot.read("quality_log")
    retained_df, removed_df = repair.repair_facts(
        star, quality_log_df, str(tmp_path / "once")
    )
    assert values(retained_df.union(removed_df.drop("reason"))) == values(
        star.fact_measurement
    )
    rerun = repair.repair_facts(
        star.replacing(fact_measurement=retained_df),
        quality_log_df,
        str(tmp_path / "twice"),
    )
    assert rerun.removed.isEmpty()
    with pytest.raises(FileExistsError):
        repair.repair_facts(star, quality_log_df, str(tmp_path / "once"))


def test_interrupted_repair_can_be_retried(spark, tmp_path, monkeypatch):
    def fill_then_crash(table, df):
        original_fill(table, df)
        raise OSError("made-up failure")

    original_fill = repair._fill
    star = make_star(spark, [make_fact(1), make_fact(2)])
    empty_log_df = make_df(spark, schemas.QUALITY_LOG, [])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(repair, "_fill", fill_then_crash)
        repair.repair_facts(star, empty_log_df, str(tmp_path))
    result = repair.repair_facts(star, empty_log_df, str(tmp_path))
    assert [values(df, "value_ug_m3") for df in result] == [[1], [2]]


def test_release_splits_quarantine_without_data_loss(spark, hostile_dir, tmp_path):
    snapshot = Snapshot(spark, hostile_dir)
    quarantine_df = snapshot.read("quarantined_measurements")
    result = repair.release_quarantine(
        quarantine_df, snapshot.read("fact_measurement"), str(tmp_path)
    )
    released_keys, remaining_keys = (values(df, *ROW_KEY) for df in result)
    assert released_keys and sorted(released_keys + remaining_keys) == values(
        quarantine_df, *ROW_KEY
    )
    assert result.released.schema == schemas.MEASUREMENT
