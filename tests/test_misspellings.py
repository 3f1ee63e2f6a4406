"""Nearly equal texts against comparing all pairs."""

import random

from flatstar.operators.misspellings import similar_texts
from flatstar.plans import tables


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_pairs_equal_comparing_all(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abé😀") for _ in range(rng.randrange(7)))
    left, right = {word() for _ in range(150)} | {"x" * 5000}, {word() for _ in range(60)}
    rows = lambda texts: spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    for most in (1, 2):
        got = {tuple(r) for r in similar_texts(rows(left), rows(right), most).collect()}
        assert got == {(a, b, edits(a, b)) for a in left for b in right if edits(a, b) <= most}


def test_places_get_the_nearest_code(spark, sf001):
    from tests.test_curated import repaired

    codes = [(", ".join(x for x in (c.country, c.district, c.municipality) if x is not None).lower(), c.place_code) for c in spark.read.parquet(f"{sf001}/place_codes.parquet").collect()]
    unmatched = {r.idLocalizacao: r for r in tables.unmatched_places(spark, sf001).collect()}
    made_up = [(-1, "portugal", "Bragaa", None), (-2, "Portgal", "Lisbao", "Lisboa"), (-3, "Atlantis", None, None)]
    places = spark.createDataFrame([tuple(r)[:4] for r in unmatched.values()] + made_up, "idLocalizacao long, Pais string, Distrito string, Concelho string")
    got = tables.suggested_codes(places, spark.read.parquet(f"{sf001}/place_codes.parquet")).collect()
    assert len(got) == len(unmatched) + 3 and any(r.place_code for r in got)
    for r in got:
        text = ", ".join(repaired(x) or "" for x in (r.Pais, r.Distrito, r.Concelho) if x is not None).lower()
        distance, code = min((edits(text, name), code) for name, code in codes)
        assert (r.distance, r.place_code) == ((distance, code) if distance <= 2 else (None, None)), r
