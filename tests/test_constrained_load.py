"""Checked loads: refusals reach everything that depends on a refused row."""

from flatstar.plans import constrained_load
from flatstar.schema import STAR_TABLES, ddl
from flatstar.session import scratch_dir


def test_refusals_cascade(spark):
    rows = {
        "T_ADJUDICANTE": [("b1", "Buyer"), ("b2", None), ("", "")],
        "T_ADJUDICATARIO": [("s1", "Supplier"), (None, None)],
        "T_CPV": [("c", None)],
        "T_LOCALIZACAO": [(1, None, None, None)],
        "T_TIPO_CONTRATO": [(1, "a", "b")],
        "T_FUNDAMENTACAO": [(1, "law")],
        "T_FATO_CONTRATO": [
            ("k1", *[None] * 7, "b1", "c", 1, 1, 1), ("k2", *[None] * 7, "b2", "x", 1, 1, 1), ("", *[None] * 7, "", None, None, None, None),
        ],
        "T_CONTRATO_ADJUDICATARIO": [("k1", "s1"), ("k2", "s1"), ("k2", "s2"), ("", "s1"), (None, "s1")],
    }
    tables = {name: spark.createDataFrame(rows[name], ddl(columns)) for name, columns in STAR_TABLES.items()}
    out = scratch_dir(spark, "test-checked-load")
    for _ in range(2):
        faults, report = constrained_load.load_checked(spark, tables, out)
        assert sorted(map(repr, map(tuple, faults.collect()))) == sorted(map(repr, [
            ("T_ADJUDICANTE", ["b2"], "NomeAdjudicante", "null"),
            ("T_ADJUDICATARIO", [None], "idAdjudicatario", "null"), ("T_ADJUDICATARIO", [None], "NomeAdjudicatario", "null"),
            ("T_FATO_CONTRATO", ["k2"], "idAdjudicante_FK", "no_parent"), ("T_FATO_CONTRATO", ["k2"], "CodigoCPV_FK", "no_parent"),
            ("T_CONTRATO_ADJUDICATARIO", ["k2", "s1"], "idcontrato", "no_parent"),
            ("T_CONTRATO_ADJUDICATARIO", ["k2", "s2"], "idcontrato", "no_parent"),
            ("T_CONTRATO_ADJUDICATARIO", ["k2", "s2"], "idAdjudicatario", "no_parent"),
            ("T_CONTRATO_ADJUDICATARIO", [None, "s1"], "idcontrato", "null"),
        ]))
        assert {r.table_name: (r.accepted_rows, r.refused_rows) for r in report.collect()} == {
            "T_ADJUDICANTE": (2, 1), "T_ADJUDICATARIO": (1, 1), "T_CPV": (1, 0), "T_LOCALIZACAO": (1, 0), "T_TIPO_CONTRATO": (1, 0),
            "T_FUNDAMENTACAO": (1, 0), "T_FATO_CONTRATO": (2, 1), "T_CONTRATO_ADJUDICATARIO": (2, 3),
        }
