"""Extended code books: given rows stay, invented ones are new, named and dealt out evenly."""

from __future__ import annotations

from collections import Counter

from carestar.plans.synth import generate_lookups
from carestar.sources.tables import source_tables

BOOKS = ("specialties", "departments", "providers", "diagnoses", "procedures")


def test_books_grow_by_the_factor(spark, sf001):
    given = source_tables(spark, sf001, BOOKS)
    out = {name: df.collect() for name, df in generate_lookups(given, 3).items()}
    for name in BOOKS:
        ident = given[name].columns[0]
        old = {r[ident] for r in given[name].collect()}
        new = [r for r in out[name] if r.is_generated]
        assert {r.member_id for r in out[name] if not r.is_generated} == old
        assert len(new) == 2 * len(old) and not old & {r.member_id for r in new}
        assert all(r.name and r.member_id > 0 for r in new)
        codes = [r.code for r in new if r.code is not None]
        if name not in ("providers", "departments"):
            assert len(set(codes)) == len(new) and not set(codes) & {r.code for r in out[name] if not r.is_generated}
            assert max(map(len, codes)) <= 10
    for parent in ("specialty_id", "department_id"):
        counts = Counter(r[parent] for r in out["providers"] if r.is_generated).values()
        assert max(counts) - min(counts) <= 1
