"""Travel times, carried-over scenarios and withdrawn versions."""

import heapq
import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from snapline.plans import reference_sql as ref
from snapline.plans import scenarios
from snapline.plans.common import staging
from snapline.plans.rebase import REBASED, VALUES, rebase_scenario, rebased, rebased_delivery
from snapline.plans.routes import network_travel_times, write_routes
from snapline.plans.schedule import ScheduleWarehouse
from snapline.sources.schemas import SESSION_KEY


def shortest(links, start):
    """Dijkstra's algorithm on (minutes, links) for each network version."""
    out = {}
    leaving = defaultdict(list)
    for version, a, b, minutes in links:
        if start in (a, b):
            out[(version, start)] = (Decimal(0), 0)
        if minutes is not None and minutes >= 0:
            leaving[(version, a)].append((b, minutes))
    queue = [(minutes, n, place) for place, (minutes, n) in out.items()]
    while queue:
        minutes, n, place = heapq.heappop(queue)
        if out[place] == (minutes, n):
            for to, more in leaving[place]:
                there, route = (place[0], to), (minutes + more, n + 1)
                if there not in out or route < out[there]:
                    out[there] = route
                    heapq.heappush(queue, (*route, there))
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_travel_times_are_the_shortest(spark, request, which):
    data_dir = request.getfixturevalue(which)
    links = spark.read.parquet(f"{data_dir}/network_links.parquet").select("network_version", "from_node", "to_node", "travel_minutes").collect()
    got = network_travel_times(spark, data_dir).collect()
    assert len(got) == len({(r.network_version, r.node) for r in got})
    assert {(r.network_version, r.node): (r.minutes, r.links) for r in got} == shortest([tuple(r) for r in links], 1)


def test_routes_use_one_way_links_and_prefer_fewer_of_them(spark):
    # Invented links: (from, to, minutes).
    links = [(1, 2, 1), (2, 3, 1), (1, 3, 2), (3, 1, 0), (4, 1, 1), (3, 5, None), (3, 6, -1), (3, 7, 0), (7, 3, 0), (3, 7, 5)]
    frame = spark.createDataFrame([("N", a, b, None if m is None else Decimal(m)) for a, b, m in links], "network_version string, from_node bigint, to_node bigint, travel_minutes decimal(7,2)")
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/out"
    write_routes(frame, 1, path)
    rows = spark.read.parquet(f"{path}/routes").groupBy("node").agg(F.min(F.struct("minutes", "links")).alias("r")).select("node", "r.*").collect()
    assert {r.node: (int(r.minutes), r.links) for r in rows} == {1: (0, 0), 2: (1, 1), 3: (2, 1), 7: (2, 2)}


def test_conflicts_and_values_of_a_merge(spark):
    def snapshot(sessions):
        """Invented sessions: id -> (workforce, unticketed); all other columns are NULL."""
        rows = spark.createDataFrame([(i, *v) for i, v in sessions.items()], "session_id int, workforce int, unticketed int")
        return rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast(REBASED[c].dataType).alias(c) for c in [*SESSION_KEY, *VALUES]])

    origin = snapshot({1: (1, 1), 2: (1, 1), 3: (1, 1), 4: (1, 1), 5: (1, None), 8: (1, 1)})
    ours = snapshot({1: (2, 1), 2: (2, 2), 3: (1, 1), 4: (2, 1), 5: (1, 5), 6: (6, 6), 7: (7, 7)})
    theirs = snapshot({1: (1, 3), 2: (3, 2), 5: (1, None), 7: (7, 0), 8: (1, 1), 9: (9, 9)})
    got = {r.session_id: (r.workforce, r.unticketed, r.conflicts) for r in rebased(ours, origin, theirs).collect()}
    assert got == {
        1: (2, 3, []),  # each side changed another value
        2: (2, 2, ["workforce"]),  # both changed it, differently; unticketed alike
        4: (2, 1, ["session"]),  # changed here, removed there; 3 was only removed
        5: (1, 5, []),
        6: (6, 6, []),
        7: (7, 7, ["unticketed"]),  # new on both sides
        9: (9, 9, []),  # new there; 8 was only removed here
    }


def test_merged_schedule_can_be_loaded(spark, small_dir):
    merged = rebase_scenario(spark, small_dir).drop("conflicts")
    delivery = f"{rebased_delivery(spark, small_dir)}/delivery"
    (version,) = [e.version_code for e in staging(spark, delivery).chain(baseline_only=False)]
    loaded = scenarios.load_scenario_version(spark, delivery, version).select(*[c for c in merged.columns if c != "subvenue_name"])
    assert loaded.count() > 0 and loaded.exceptAll(merged.drop("subvenue_name")).isEmpty()
    assert loaded.count() == merged.count()


def test_baseline_and_unknown_versions_are_not_carried_over(spark, small_dir):
    assert rebase_scenario(spark, small_dir, "BASE-01").isEmpty()
    assert rebase_scenario(spark, small_dir, "NO-SUCH").isEmpty()


def test_withdrawn_version_leaves_no_trace(spark, small_dir, monkeypatch):
    st = staging(spark, small_dir)
    warehouse = ScheduleWarehouse(spark, small_dir, root=tempfile.mkdtemp(prefix="run-", dir="/tmp"), staging=st)
    warehouse.run()
    first, second, *later = [e.version_code for e in st.chain()]
    before = warehouse.wh.registered()

    # A withdrawal that fails after its first load leaves the register as it was.
    load = warehouse._load
    with monkeypatch.context() as broken:
        broken.setattr(warehouse, "_load", lambda seq, entry, last: load(seq, entry, last) if entry.version_code == later[0] else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            warehouse.withdraw(second)
    assert warehouse.wh.registered() == before

    warehouse.withdraw(second)
    without = duck(small_dir)
    without.execute(f"CREATE OR REPLACE VIEW version_catalog AS SELECT * FROM read_parquet('{small_dir}/version_catalog.parquet') WHERE version_code <> '{second}'")
    assert_same(warehouse.facts(), without, ref.FACT_HISTORY_SQL, ("record_id",))
    assert_same(warehouse.dimension_counts(), without, ref.DIMENSION_COUNTS_SQL)
    after = warehouse.wh.registered()
    assert [r["version_code"] for r in after] == [first, *later]
    warehouse.withdraw(second)
    status = {r.version_code: r.status for r in warehouse.run().collect()}
    assert warehouse.wh.registered() == after and status[second] == "withdrawn"
    assert warehouse.facts().select("record_id").distinct().count() == warehouse.facts().count()
