"""Arrival positions over range slices, against plain sorting of the same rows."""

from __future__ import annotations

from collections import defaultdict

from marketflow.operators.ordinals import slice_positions


def _rows():
    # Made up for the test: group 1 holds most rows; a null group, null order
    # values and a tie on the order value are mixed in.
    rows = [(1, i * 7 % 2003, f"a{i}") for i in range(2000)]
    rows += [(2, i, "b") for i in range(0, 50, 5)]
    rows += [(None, 3, "n"), (None, 1, "n")]
    rows += [(3, None, "x"), (3, 7, "y"), (3, None, "z")]
    rows += [(4, 5, "t"), (4, 5, "u")]
    return rows


def test_pairs_sort_like_the_order_and_never_repeat(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g long, o long, v string")
    got = slice_positions(df, ["g"], ["o"], "page", "pos", slices=6).collect()
    assert sorted((r.g is None, r.g, r.o is None, r.o, r.v) for r in got) == sorted(
        (g is None, g, o is None, o, v) for g, o, v in rows
    )
    by_group = defaultdict(list)
    for r in got:
        by_group[r.g].append(r)
    for g, members in by_group.items():
        pairs = [(r.page, r.pos) for r in members]
        assert len(set(pairs)) == len(pairs), g
        in_pair_order = [r.o for r in sorted(members, key=lambda r: (r.page, r.pos))]
        nulls_first = [(o is not None, o or 0) for o in in_pair_order]
        assert nulls_first == sorted(nulls_first), g
    # The large group is spread over several slices instead of one task.
    assert len({r.page for r in by_group[1]}) > 1


def test_a_single_row_group_starts_at_zero(spark):
    df = spark.createDataFrame([(9, 1)], "g int, o int")
    (r,) = slice_positions(df, ["g"], ["o"]).collect()
    assert r.pos == 0
