"""Suggestions for unmatched outlets against comparisons of all pairs; codes and names are made up."""

import random

from ledgerforge.operators.suggestions import nearest_names, suggest_agencies, unmatched_outlets
from ledgerforge.schema import AGENCY_SCHEMA, LEDGER_COLUMNS


def edits(a, b):
    row = [*range(len(b) + 1)]
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_names_match_all_pairs(spark):
    rng = random.Random(1)
    made = lambda: "".join(rng.choices("abé", k=rng.choice([1, 2, 3, 4, 5, 6, 9, 14])))
    known, names = {made() for _ in range(80)}, {made() for _ in range(150)}
    frame = lambda values: spark.createDataFrame([(v,) for v in values], "name string")
    found = {(r.name, r.found, r.distance) for r in nearest_names(frame([*names, *names]), frame(known)).collect()}
    expected = set()
    for name in names:
        apart = {k: edits(name, k) for k in known}
        nearest = min(apart.values())
        expected |= {(name, k, d) for k, d in apart.items() if d == nearest <= 2}
    assert found == expected and {d for *_, d in found} == {0, 1, 2}


def test_codes_come_before_names_and_groups_without_a_match_stay(spark):
    directory = [("AG01 ", "Plage Nord", "x"), ("ag01", "Plage Nord", "x"), ("AG02", "Marché Central", None), ("AG03", None, "x"), ("AG04", "Marche central", "x")]
    agencies = spark.createDataFrame([(c, n, t, t, t, t) for c, n, t in directory], AGENCY_SCHEMA)
    sales = [("Ag 01", "Marché Central", 5), ("Ag 01", "Marché Central", None), ("ZZ", "MARCHÉ CENTRALE", 7), (None, " ", 1), ("AG03", "Plage Nor", 2), ("Q", "nothing like it", 3)]
    blank = dict.fromkeys(LEDGER_COLUMNS)
    rows = [(*{**blank, "CODE_ENTITE": c, "LIBELLE_ENTITE": n}.values(), g, "orders") for c, n, g in sales]
    columns = [c if c != "MONTANT_TTC" else "unused" for c in LEDGER_COLUMNS]
    ledger = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns) + ", MONTANT_TTC long, FEED string")
    found = {tuple(r)[1:] for r in suggest_agencies(unmatched_outlets(ledger), agencies).collect()}
    assert found == {
        ("Ag 01", "Marché Central", 2, 5, "AG01", "Plage Nord", "code", 0),
        ("Ag 01", "Marché Central", 2, 5, "ag01", "Plage Nord", "code", 0),
        ("ZZ", "MARCHÉ CENTRALE", 1, 7, "AG02", "Marché Central", "name", 1),
        (None, " ", 1, 1, None, None, None, None),
        ("AG03", "Plage Nor", 1, 2, "AG03", None, "code", 0),
        ("Q", "nothing like it", 1, 3, None, None, None, None),
    }
