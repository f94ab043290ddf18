"""Unions of polygons, checked on a lattice of unit squares and on touching shapes made up for the tests."""

import itertools
import random

import numpy as np
from geoloom.functions import geometry as G
from geoloom.operators.dissolve import dissolve, outline


def ring(corners):
    return "(" + ", ".join(f"{x} {y}" for x, y in [*corners, corners[0]]) + ")"


def box(x, y, width=1, height=1):
    return [(x, y), (x + width, y), (x + width, y + height), (x, y + height)]


def layer(spark, rows):
    return (spark.createDataFrame(rows, "id long, grp string, wkt string")
            .select("id", "grp", G.parse_wkt("wkt")["geom"].alias("geom")))


def flood(cells, sides):
    """Number of connected sets of cells."""
    cells, found = set(cells), 0
    while cells:
        found, todo = found + 1, [cells.pop()]
        while todo:
            x, y = todo.pop()
            near = {(x + dx, y + dy) for dx, dy in sides} & cells
            cells -= near
            todo += near
    return found


def test_unions_count_parts_and_holes(spark):
    diamond = [(2, 0), (3, 1), (2, 2), (1, 1)]
    rows = [
        (1, "hole touches shell", f"POLYGON ({ring(box(0, 0, 4, 4))}, {ring(diamond)})"),
        (2, "corner", f"POLYGON ({ring(box(0, 0))})"), (3, "corner", f"POLYGON ({ring(box(1, 1))})"),
        (4, "filled", f"POLYGON ({ring(box(0, 0, 3, 3))}, {ring(box(1, 1))})"), (5, "filled", f"POLYGON ({ring(box(1, 1))})"),
        (6, "overlap", f"POLYGON ({ring(box(0, 0, 2, 2))})"), (7, "overlap", f"POLYGON ({ring(box(1, 1, 2, 2))})"),
        (8, "equal", f"POLYGON ({ring(box(0, 0))})"), (9, "equal", f"POLYGON ({ring(box(0, 0))})"),
        (10, None, f"POLYGON ({ring(box(0, 0))})"),
        (11, "uneven", f"POLYGON ({ring(box(0, 0, 2, 1))})"), (12, "uneven", f"POLYGON ({ring(box(.5, 1, 3, 1))})"),
    ]
    # Random squares of a lattice: parts are joined by sides; a hole is an enclosed gap inside one part.
    draw = random.Random(3)
    for case in range(3):
        cells = [c for c in itertools.product(range(6), range(6)) if draw.random() < 0.6]
        rows += [(100 * (case + 1) + i, f"lattice {case}", f"POLYGON ({ring(box(*c))})") for i, c in enumerate(cells)]
    got = {r.grp: r for r in dissolve(layer(spark, rows), "id", "grp").collect()}
    shapes = {g: (r.parts, r.holes) for g, r in got.items() if g is None or not g.startswith("lattice")}
    assert shapes == {"hole touches shell": (1, 1), "corner": (2, 0), "filled": (1, 0), "overlap": (1, 0),
                      "equal": (1, 0), None: (1, 0), "uneven": (1, 0)}
    sides = [(1, 0), (-1, 0), (0, 1), (0, -1)]
    draw = random.Random(3)
    for case in range(3):
        cells = {c for c in itertools.product(range(6), range(6)) if draw.random() < 0.6}
        parts, holes, todo = flood(cells, sides), 0, set(cells)
        while todo:
            part, grow = set(), {next(iter(todo))}
            while grow:
                part |= grow
                grow = {(x + a, y + b) for x, y in grow for a, b in sides} & todo - part
            todo -= part
            # Gaps of one part, which meet by sides; the ground around it is one more.
            gap = set(itertools.product(range(-1, 7), range(-1, 7))) - part
            holes += flood(gap, sides) - 1
        assert (got[f"lattice {case}"].parts, got[f"lattice {case}"].holes) == (parts, holes), cells


def test_outline_has_no_inner_edges(spark):
    rows = [(i, "g", f"POLYGON ({ring(box(i, 0))})") for i in range(5)]
    pieces = outline(layer(spark, rows), "id", "grp").collect()
    assert len(pieces) == 12 and len({p.ring for p in pieces}) == 1
    assert not [p for p in pieces if p.ax == p.bx and 0 < p.ax < 5]
