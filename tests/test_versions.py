"""Attribute versions over batches, and customers under several spellings."""

from __future__ import annotations

import datetime as dt
import random

from starmart import schemas
from starmart.operators import versions
from starmart.operators.identity import identify, move_facts
from tests.builders import T0, UTC, d, star_frames

SPEC = schemas.CUSTOMER_DIM
BATCH = "customer_name string, customer_address string, customer_birthday date, customer_email string, valid_from timestamp"


def _plain(rows):
    return sorted((tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in rows), key=str)


def test_versions_equal_a_replay_row_by_row(spark):
    draw = random.Random(3)
    names, places = ["Ann", "Ben", "Cy", None], ["A", "B", None]
    dimension = [(i, name, "A", None, "x@example.test", T0) for i, name in enumerate(["Ann", "Ann", "Ben", None], 1)]
    batches = [(draw.choice(names), draw.choice(places), draw.choice([None, d(1, 1)]), "x@example.test", dt.datetime(2024, 2, day, tzinfo=UTC))
               for day in range(1, 9) for _ in range(2)]
    history = versions.first_versions(spark.createDataFrame(dimension, schemas.D_CUSTOMER), SPEC)
    together = versions.advance_versions(history, spark.createDataFrame(batches, BATCH), SPEC)

    expected = [[i, name, address, born, mail, loaded, None] for i, name, address, born, mail, loaded in dimension]
    for when in sorted({row[4] for row in batches}):
        best = {}
        for name, address, born, mail, _ in (row for row in batches if row[4] == when and row[0]):
            rank = (address or "", born or dt.date.min)
            best[name] = max(best.get(name, (rank, address, born)), (rank, address, born), key=lambda b: b[0])
        for name, (_, address, born) in sorted(best.items()):
            current = [v for v in expected if v[1] == name and v[6] is None]
            for version in current:
                if (version[2], version[3]) != (address, born):
                    version[6] = when
                    expected.append([version[0], name, address, born, "x@example.test", when, None])
            if not current:
                expected.append([max(v[0] for v in expected) + 1, name, address, born, "x@example.test", when, None])
    assert _plain(together.collect()) == _plain(expected)

    one_by_one = history
    for when in sorted({row[4] for row in batches}):
        batch = spark.createDataFrame([row for row in batches if row[4] == when], BATCH)
        one_by_one = versions.advance_versions(one_by_one, batch, SPEC).checkpoint()
    assert _plain(one_by_one.collect()) == _plain(expected)
    again = versions.advance_versions(one_by_one, spark.createDataFrame(batches[-2:], BATCH), SPEC)
    assert _plain(again.collect()) == _plain(expected)


def test_spelling_variants_become_one_person(spark):
    customers = [(1, "José  Núñez ", "A", None, "J@example.test", T0), (2, "josé núñez", "B", None, "j@EXAMPLE.test", T0),
                 (3, "Jose Nunez", "C", None, "j@example.test", T0), (4, None, "D", None, "j@example.test", T0),
                 (5, None, "D", None, "j@example.test", T0)]
    found = identify(spark.createDataFrame(customers, schemas.D_CUSTOMER))
    assert {r.customer_id: (r.person_id, r.merged_ids) for r in found.collect()} == {1: (1, 2), 2: (1, 2), 3: (3, 1), 4: (4, 1), 5: (5, 1)}
    facts = star_frames(spark, [(i, i % 5 + 1, 1, "toys", "1.00", d(1, 1), None, "done") for i in range(10)])["f_order"]
    moved = move_facts(facts, found)
    assert moved.columns == facts.columns
    assert sorted(r.customer_id for r in moved.collect()) == [1, 1, 1, 1, 3, 3, 4, 4, 5, 5]
