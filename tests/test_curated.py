"""The curated contract table and its totals, row by row in plain Python."""

import datetime as dt
import os
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pytest

from flatstar.functions.cells import MISSING_TOKENS
from flatstar.plans import curated
from flatstar.schema import SOURCE_FIELDS


def repaired(text):
    if text is None or text in MISSING_TOKENS:
        return None
    try:
        return text.encode("latin-1").decode("utf-8")
    except (UnicodeEncodeError, UnicodeDecodeError):
        return text


def day(text):
    for form, parts in ((r"(\d{4})-(\d\d)-(\d\d)", (1, 2, 3)), (r"(\d\d)/(\d\d)/(\d{4})", (3, 2, 1))):
        if text and (m := re.fullmatch(form, text, re.A)):
            try:
                return dt.date(*(int(m[i]) for i in parts))
            except ValueError:
                return None


def expected(row, codes):
    cell = {c: repaired(row[c]) for c in SOURCE_FIELDS}
    price = cell["precoContratual"] or ""
    price = Decimal(price.replace(",", ".")).quantize(Decimal("0.01"), ROUND_HALF_UP) if re.fullmatch(r"-?\d+([.,]\d+)?", price, re.A) else None
    days = re.fullmatch(r"(\d+)(\.0+)?", cell["prazoExecucao"] or "", re.A)
    code = lambda x: x and x.split(" - ")[0]
    suppliers = [c for c in map(code, (cell["adjudicatarios"] or "").split(" | ")) if c]
    places = [codes.get(tuple(p.strip().lower() for p in item.split(", "))) for item in (cell["localExecucao"] or "").split(" | ")]
    unique = lambda xs: tuple(dict.fromkeys(x for x in xs if x))
    kind = cell["tipoprocedimento"]
    return (cell["idcontrato"], day(cell["dataPublicacao"]), day(cell["dataCelebracaoContrato"]), price, int(days[1]) if days else None,
            code(cell["adjudicante"]), code(cell["cpv"]), kind and kind.strip().lower(), unique(suppliers), unique(places))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_contracts_and_totals(spark, scale):
    data = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows, codes, district = {}, {}, {}
    for row in sorted(spark.read.parquet(f"{data}/contract_rows.parquet").collect(), key=lambda r: r.row_seq):
        if row.idcontrato is not None and row.idcontrato not in MISSING_TOKENS:
            rows.setdefault(row.idcontrato, row)
    for c in spark.read.parquet(f"{data}/place_codes.parquet").collect():
        key = tuple(x.strip().lower() for x in (c.country, c.district, c.municipality) if x is not None)
        codes[key] = min(c.place_code, codes.get(key, c.place_code))
        district[c.place_code] = {"distrito": c.place_code, "concelho": c.parent_code, "pais": None}[c.level]
    want = [expected(row, codes) for row in rows.values()]
    got = curated.curated_contracts(spark, data).collect()
    assert sorted(map(repr, want)) == sorted(repr((*r[:8], tuple(r[8]), tuple(r[9]))) for r in got)

    cube = defaultdict(lambda: [0, None])
    for contract in want:
        division = contract[6][:2] if contract[6] and len(contract[6]) >= 2 else None
        month = contract[1] and contract[1].replace(day=1)
        for n in range(5):
            for dims in combinations(curated.DIMENSIONS, n):
                for home in ({district[p] for p in contract[9]} - {None} or {None}) if "district" in dims else [None]:
                    values = dict(month=month, district=home, division=division, procedure=contract[7])
                    total = cube[(",".join(dims), *(values[d] if d in dims else None for d in curated.DIMENSIONS))]
                    total[0] += 1
                    if contract[3] is not None:
                        total[1] = (total[1] or 0) + contract[3]
    found = {tuple(r)[:5]: list(r)[5:] for r in curated.contract_value_cube(spark, data).collect()}
    assert found == dict(cube)
