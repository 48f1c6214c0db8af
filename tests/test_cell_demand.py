"""Requests per cell against laying every box over every cell."""

from __future__ import annotations

import math
import random

from zonekit.functions.geometry import BOX_DDL
from zonekit.operators.cell_demand import cell_demand

PARSED = f"request_id bigint, box_a {BOX_DDL}, box_b {BOX_DDL}, error string"


def covers(box, cell):
    if box is None or box[0] > box[1] or box[2] > box[3]:
        return False
    below = all(box[2 * axis] * 100 < cell[axis] + 1 for axis in (0, 1))
    return below and all(math.inf if box[2 * axis + 1] == math.inf else math.floor(min(box[2 * axis + 1], 1e9) * 100) >= cell[axis] for axis in (0, 1))


def test_counts_equal_brute_force(as_table):
    rng = random.Random(8)

    def box():
        south, west = rng.uniform(-0.4, 0.4), rng.uniform(-0.4, 0.4)
        return tuple(round(v, 3) for v in (south, south + rng.uniform(-0.02, 0.3), west, west + rng.uniform(-0.02, 0.3)))

    requests = [(i, box(), box() if i % 3 == 0 else None, None) for i in range(300)]
    inf = math.inf
    requests += [(400, (-inf, inf, -1e300, 1e300), (-1.0, 1.0, -1.0, 1.0), None), (401, (5.0, 6.0, 0.0, 1.0), None, None)]
    requests += [(402, (0.1, 0.0, 0.0, 1.0), box(), None), (403, None, None, "unknown query type")]
    cells = sorted({(rng.randrange(-30, 30), rng.randrange(-30, 30)) for _ in range(300)})
    found = cell_demand(as_table([(*c, 7) for c in cells], "cell_lat bigint, cell_lon bigint, n bigint"), as_table(requests, PARSED))
    wanted = {c: sum(covers(a, c) or covers(b, c) for _, a, b, error in requests if not error) for c in cells}
    assert {(r.cell_lat, r.cell_lon): r.requests for r in found.collect()} == wanted


def test_no_cells_and_no_requests(as_table):
    ddl = "cell_lat bigint, cell_lon bigint, n bigint"
    parsed = as_table([(1, (0.0, 1.0, 0.0, 1.0), None, None)], PARSED)
    assert cell_demand(as_table([], ddl), parsed).collect() == []
    assert [r.requests for r in cell_demand(as_table([(0, 0, 1)], ddl), parsed.where("request_id = 2")).collect()] == [0]
