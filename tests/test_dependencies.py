"""The graph jobs on random graphs with a hub, cycles and a long chain, against brute force."""

import random

import pytest

from tableferry.operators import dependencies
from tableferry.operators.dependencies import pieces
from tableferry.session import settings
from tableferry.storage import pin
from tests.helpers import assert_rows, frame

CHAIN_LENGTH = 300


def random_graph():
    chooser = random.Random(6)
    names = [f"t{n}" for n in range(120)] + ["�", "📦", ""]
    chain = [f"c{n}" for n in chooser.sample(range(CHAIN_LENGTH), CHAIN_LENGTH)]
    links = [(chooser.choice(names), chooser.choice(names)) for _ in range(110)]
    links += [(name, "t0") for name in names[::5]] + list(zip(chain, chain[1:]))
    links += [(chain[n], chain[n + 5]) for n in range(0, CHAIN_LENGTH - 5, 60)]
    links += [("t1", "t2"), ("t2", "t3"), ("t3", "t1"), ("t4", "t4"), ("�", "📦")] * 2
    links += [("t5", "unknown"), ("unknown", chain[0])]
    return names + chain, links


NAMES, LINKS = random_graph()
PARENTS = {
    name: {b for a, b in LINKS if a == name != b and b in NAMES} for name in NAMES
}


@pytest.fixture(params=["whole", "in small pieces"])
def graph(request, spark, monkeypatch):
    """In pieces of a few rows, tasks can work out next to nothing on their own."""
    piece_rows = pieces.PIECE_ROWS if request.param == "whole" else 7
    monkeypatch.setattr(pieces, "PIECE_ROWS", piece_rows)
    links = frame(spark, "child_table string, parent_table string", LINKS)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": piece_rows}):
        yield frame(spark, "table_name string", zip(NAMES)), links


@pytest.fixture
def few_passes(monkeypatch):
    """Fails a job that follows the long chain link by link."""
    pins = []

    def counted_pin(rows, **metrics):
        pins.append(rows)
        assert len(pins) < CHAIN_LENGTH / 5
        return pin(rows, **metrics)

    for module in ("links", "waves", "groups", "hierarchy"):
        monkeypatch.setattr(f"{dependencies.__name__}.{module}.pin", counted_pin)


def test_load_waves(graph, few_passes, either_join):
    waves = {}
    for wave in range(len(NAMES)):
        waves |= {
            n: wave for n in NAMES if n not in waves and PARENTS[n] <= waves.keys()
        }
    expected = [(name, len(PARENTS[name]), waves.get(name)) for name in NAMES]
    assert_rows(dependencies.load_waves(*graph), expected)


def test_a_deep_braid_within_a_schema_takes_few_passes(spark, few_passes):
    links = [(f"t{n}", f"t{n - back}") for n in range(2000) for back in (1, 2, 3)]
    links += [(f"t{n}", "hub") for n in range(2000)]
    tables = [("hub", None), *((f"t{n}", "braided") for n in range(2000))]
    waves = dependencies.load_waves(
        frame(spark, "table_name string, source_schema string", tables),
        frame(spark, "child_table string, parent_table string", links),
    )
    assert_rows(
        waves, [("hub", 0, 0), *((f"t{n}", min(n, 3) + 1, n + 1) for n in range(2000))]
    )


@pytest.mark.parametrize("braids, piece_rows", [(1, pieces.PIECE_ROWS), (10, 2500)])
def test_braids_across_schemas_take_few_passes(
    spark, few_passes, monkeypatch, braids, piece_rows
):
    monkeypatch.setattr(pieces, "PIECE_ROWS", piece_rows)
    links = [(f"t{n}", f"t{n - back * braids}") for n in range(2000) for back in (1, 2)]
    tables = [(f"t{n}", f"schema{n}") for n in range(2000)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        waves = dependencies.load_waves(
            frame(spark, "table_name string, source_schema string", tables),
            frame(spark, "child_table string, parent_table string", links),
        )
    assert_rows(
        waves, [(f"t{n}", min(n // braids, 2), n // braids) for n in range(2000)]
    )


def test_cutover_groups(graph, few_passes, either_join):
    groups = {name: {name} for name in NAMES}
    for child, parents in PARENTS.items():
        merged = groups[child].union(*(groups[parent] for parent in parents))
        groups |= dict.fromkeys(merged, merged)
    expected = [(name, min(group), len(group)) for name, group in groups.items()]
    assert_rows(dependencies.cutover_groups(*graph), expected)


def test_parent_first_layers(spark, few_passes, either_join):
    chooser = random.Random(6)
    parents = {
        n: chooser.choice([None, n, 0, *chooser.sample(range(220), 5)])
        for n in range(200)
    }
    parents |= {1000 + n: 1001 + n for n in range(CHAIN_LENGTH)}
    parents |= {-1: -2, -2: -1, -3: -1, -4: -5, -5: -6, -6: -4}
    expected = []
    for key in parents:
        path = [key]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        top, above = path[-1], parents[path[-1]]
        if above in path[:-1]:
            expected.append((key, "cycle", None, None))
        else:
            status = "rooted" if above in (None, top) else "dangling"
            expected.append((key, status, top, len(path) - 1))
    rows = frame(spark, "key bigint, parent bigint", parents.items())
    assert_rows(dependencies.parent_first_layers(rows, "key", "parent"), expected)
