"""History log parsing, latest values and reset detection against plain Python."""

import re

import duckdb
import pytest

from postflow.operators import logs as L
from postflow.sources.tables import read_table

HEADER = re.compile(r"^-{11} (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) -{11}\Z")
COUNT = re.compile(r"[+-]?[0-9]+\Z")


def plain_parse(path):
    rows = duckdb.connect().execute(
        f"select run_id, app, line_no, line from '{path}/history_lines.parquet' order by run_id, line_no").fetchall()
    out, state = [], {}
    for run, app, no, line in rows:
        time, block = state.get(run, (None, 0))
        m = HEADER.match(line)
        if m:
            state[run] = (m.group(1), block + 1)
            continue
        f = line.split()
        if len(line) > 1 and len(f) == 2 and COUNT.match(f[1]) and -2**63 <= int(f[1]) < 2**63:
            out.append((run, app, no, time, block, f[0], int(f[1])))
    return out


@pytest.mark.parametrize("block_lines", [7, 1 << 16])
def test_parse_history_matches_plain_python(spark, sf01, block_lines):
    parsed = L.parse_history(read_table(spark, sf01, "history_lines"), block_lines=block_lines)
    got = sorted((r.run_id, r.app, r.line_no, r.batch_time.strftime("%Y-%m-%d %H:%M:%S") if r.batch_time else None,
                  r.block, r.key, r.n) for r in parsed.collect())
    assert got == sorted(plain_parse(sf01))


@pytest.mark.parametrize("block_lines", [5, 1 << 16])
def test_falling_totals_match_plain_python(spark, sf01, block_lines):
    rows = plain_parse(sf01)
    prev, expected = {}, []
    for run, _, no, _, _, key, n in rows:
        if (run, key) in prev and n < prev[(run, key)]:
            expected.append((run, key, no, prev[(run, key)], n))
        prev[(run, key)] = n
    parsed = L.parse_history(read_table(spark, sf01, "history_lines"))
    got = sorted(tuple(r) for r in L.falling_totals(parsed, block_lines=block_lines).collect())
    assert got == sorted(expected) and expected


def test_latest_counts_take_the_last_line(spark, sf01):
    rows = plain_parse(sf01)
    last = {}
    for run, app, no, _, _, key, n in rows:
        last[(run, key)] = (app, n, no)
    got = {(r.run_id, r.key): (r.app, r.n, r.last_line)
           for r in L.latest_counts(L.parse_history(read_table(spark, sf01, "history_lines"))).collect()}
    assert got == last
