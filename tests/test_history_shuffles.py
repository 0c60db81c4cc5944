"""Session histories are built with as few shuffles of whole rows as their keys need."""

import pytest
from pyspark.sql import functions as F

from snapline.functions.expressions import open_end
from snapline.operators import scd2
from snapline.plans import profiles
from snapline.sources.schemas import FACT_STORE, SCHEDULE_ROWS


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_rebuilt_history_is_not_shuffled_by_version(spark, small_dir, capsys):
    plan = _plan(profiles.rebuild_fact_history(spark, small_dir), capsys)
    assert "hashpartitioning(sport_discipline" in plan
    assert "hashpartitioning(version_code" not in plan


def _states(spark, sport: str, stored_hash=None):
    """One stored session without a venue, and a snapshot that holds it with ``sport``."""
    values = {"sport_discipline": F.lit("Rowing"), "session_id": F.col("id"), "record_id": F.col("id"), "valid_to": open_end()}
    row = spark.range(1).select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in FACT_STORE.fields])
    snapshot = spark.range(1).select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEDULE_ROWS.fields])
    snapshot = scd2.prepare_snapshot(snapshot.withColumn("sport_discipline", F.lit(sport)))
    return row.withColumn("hash_key", F.lit(stored_hash) if stored_hash else scd2.session_hash()), snapshot


def test_natural_key_merge_deals_rows_out_by_hash_only(spark, capsys):
    joined = scd2.join_states(*_states(spark, "Rowing"), scd2.SCD2_NATURAL_KEY)
    plan = _plan(joined, capsys)
    assert "hashpartitioning(c_hash_key" in plan and "hashpartitioning(coalesce" not in plan
    assert [(r["_new"], r["_gone"], r["_changed"]) for r in joined.collect()] == [(False, False, False)]


def test_natural_key_merge_compares_the_columns_too(spark):
    _, snapshot = _states(spark, "Sailing")
    # A stored hash that equals that of another session, made up for the test.
    stored, _ = _states(spark, "Sailing", snapshot.first()["hash_key"])
    joined = scd2.join_states(stored, snapshot, scd2.SCD2_NATURAL_KEY)
    assert sorted((r["_new"], r["_gone"]) for r in joined.collect()) == [(False, True), (True, False)]


def _versions(spark):
    """Stored sessions 0 to 5 and a snapshot without 0, with a new 6, and with other seats for 1 and 2."""
    seats = F.when(F.col("id") != 2, F.col("id"))  # session 2 has no gross seats but net seats, then the other way round
    values = {"session_id": F.col("id"), "record_id": F.col("id"), "valid_to": open_end(), "version_array": F.array(F.lit("A"))}
    stored = values | {"gross_seats": seats, "net_seats": F.when(F.col("id") == 2, F.lit(9))}
    stored = spark.range(6).select(*[stored.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in FACT_STORE.fields])
    listed = values | {"gross_seats": F.when(F.col("id") == 2, F.lit(9)).when(F.col("id") == 1, F.lit(100)).otherwise(seats)}
    listed = spark.range(1, 7).select(*[listed.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEDULE_ROWS.fields])
    stored = stored.withColumn("hash_key", scd2.session_hash()).withColumn("is_current", F.lit(True))
    return stored, scd2.prepare_snapshot(listed)


def test_only_sessions_that_differ_are_joined(spark):
    stored, snapshot = _versions(spark)
    touched = scd2.touched_sessions(stored, snapshot, scd2.SCD2)
    rows = stored.select("session_id", "hash_key").union(snapshot.select("session_id", "hash_key")).distinct()
    assert sorted(r["session_id"] for r in rows.join(touched, "hash_key").collect()) == [0, 1, 2, 6]


@pytest.mark.parametrize("rules", [scd2.SCD2, scd2.SCD2_TAG_DELETES, scd2.SCD2_NATURAL_KEY, scd2.SCD2_AUDITED, scd2.UPSERT_IN_PLACE])
@pytest.mark.parametrize("broadcast", [0, 100])
def test_merge_of_touched_sessions_equals_merge_of_all(spark, monkeypatch, rules, broadcast):
    monkeypatch.setattr(scd2, "TOUCHED_HASHES", broadcast)
    stored, snapshot = _versions(spark)
    want = scd2.stored_rows(scd2.join_states(stored, snapshot, rules), "B", "2030-01-01 00:00:00", rules)
    got = scd2.merged_rows(stored, snapshot, "B", "2030-01-01 00:00:00", rules)
    assert sorted(map(str, got.select(*want.columns).collect())) == sorted(map(str, want.collect()))


def test_venue_profiles_are_shuffled_once(spark, small_dir, capsys):
    plan = _plan(profiles.venue_profile_versions(spark, small_dir), capsys)
    assert plan.count("Exchange hashpartitioning(") == 1
