"""Dealing seats against plain Sainte-Laguë, and whole texts in a mix, on rows made up for these tests."""

import heapq
import random
from collections import Counter

from yardstick.llm import mixing


def _plain(votes, seats):
    dealt = dict.fromkeys(votes, 0)
    heap = [(-size, name) for name, size in votes.items() if size > 0]
    heapq.heapify(heap)
    for _ in range(seats if heap else 0):
        name = heapq.heappop(heap)[1]
        dealt[name] += 1
        heapq.heappush(heap, (-votes[name] / (2 * dealt[name] + 1), name))
    return dealt


def test_seats_are_dealt_as_one_by_one(spark):
    rng = random.Random(7)
    groups = [({"large": 1000.0} | {f"s{i:02}": 5.5 for i in range(60)}, 300), ({f"s{i:04}": 1.0 + i % 7 for i in range(2000)}, 500),
              ({"a": 10.0, "b": 10.0, "c": 10.0}, 4), ({"a": 0.0}, 5), ({"a": 3.0, "b": 0.0}, 0), ({"a": 1e12, "b": 1.0}, 1000)]
    groups += [({f"s{i:03}": rng.paretovariate(0.5) for i in range(rng.randint(1, 80))}, rng.randint(0, 900)) for _ in range(40)]
    rows = [(number, name, size, seats) for number, (votes, seats) in enumerate(groups) for name, size in votes.items()]
    found = mixing.apportion(spark.createDataFrame(rows, "of int, name string, votes double, seats long"), ["of"], "votes", "seats", ["name"])
    got = {(row["of"], row["name"]): row["dealt"] for row in found.collect()}
    assert got == {(number, name): n for number, (votes, seats) in enumerate(groups) for name, n in _plain(votes, seats).items()}


def test_a_mix_holds_whole_texts(spark):
    rows = [("one two three", 3, 7), ("four five", 2, 1), ("six seven eight", 3, 1), ("nine", 1, 0)]
    mixed = spark.createDataFrame(rows, "text string, size long, taken long")
    assert Counter(row.text for row in mixing.repeated_texts(mixed).collect()) == {"one two three": 2, "four five": 1}
