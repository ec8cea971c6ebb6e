"""User programs with a running state against a loop over the messages. All payloads are made up."""

import json
import random

import pytest
from conftest import landed_rows

from tidewatch.operators import programs
from tidewatch.operators.programs import LINES_WITH_READING, Program, run_program
from tidewatch.plans import jobs

COUNTER = Program(0, lambda n, kind, payload: (n + 1, (n + 1,)), lambda a, b: a + b, "count long")


def running_sum() -> Program:
    """Sums numbers and the levels in JSON payloads; gives the sum so far at each of them."""
    def add(total, kind, payload):
        level = payload if kind == "number" else json.loads(payload).get("level", 0) if kind == "json" else None
        return (total, None) if level is None else (total + level, (kind, total + level))

    return Program(0.0, add, lambda a, b: a + b, "kind string, total double")


def messages(spark):
    rng = random.Random(4)
    texts = ["7.", "007", "1.5", "a", " 42", "-1", "", None, '{"level":2}', "{}", b"\xff\x00", "b `$"]
    busy = landed_rows(spark, [(rng.choice(texts), None) for _ in range(400)], topic="busy")
    return busy.unionByName(landed_rows(spark, [(t, None) for t in texts], topic="calm")).unionByName(busy.limit(30))


@pytest.mark.parametrize("program", [COUNTER, running_sum(), LINES_WITH_READING])
@pytest.mark.parametrize("stretch", [1, 7, 3600])
def test_equals_a_loop(spark, program, stretch):
    df = messages(spark)
    kinds = {(r.topic, r.offset): r.kind for r in programs.with_payload(df).collect()}
    want, states = {}, {}
    for r in sorted(df.distinct().collect(), key=lambda r: (r.topic, r.offset)):
        kind = kinds[r.topic, r.offset]
        text = bytes(r.value or b"")
        payload = text if kind == "binary" else float(text) if kind == "number" else text.decode()
        states[r.topic], result = program.step(states.get(r.topic, program.start), kind, payload)
        if result is not None:
            want[r.topic, r.offset] = result
    assert {(r.topic, r.offset): tuple(r)[3:] for r in run_program(df, program, stretch).collect()} == want


def test_lines_carry_the_latest_reading(spark):
    df = landed_rows(spark, [(t, None) for t in ("a", "7.", "-1", "", "{}", "b `$", "007.5", "c")])
    rows = run_program(df, stretch_seconds=2).collect()
    assert {r.offset: (r.line, r.reading) for r in rows} == {0: ("a", None), 2: ("-1", 7.0), 5: ("b `$", 7.0), 7: ("c", 7.5)}


def test_no_messages(spark):
    assert run_program(landed_rows(spark, []), COUNTER).count() == 0


def test_a_program_counts_the_landed_topics(spark, data_dir):
    rows = jobs.log_lines_with_reading(spark, data_dir, COUNTER).groupBy("topic").agg({"count": "max"}).collect()
    assert {tuple(r) for r in rows} == {(r.topic, r.messages) for r in jobs.message_count_per_topic(spark, data_dir).collect()}
