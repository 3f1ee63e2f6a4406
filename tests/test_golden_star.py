"""The six-row golden input: compat and clean stars worked out by hand."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from flatstar.plans import star
from flatstar.schema import SOURCE_FIELDS

# Made-up contract rows for the test, covering partial places, multi-valued
# cells, a repeated id, a code written without a name and a name with ' - '.
GOLDEN = [
    (1, "100", "Bens", "Direto", "501 - Município A", "601 - Alfa, Lda", "30 - Papel", "Portugal, Porto, Maia", "Artigo 20", "1000.50"),
    (2, "101", "Serviços", "Concurso", "501 - Mun. A", "602 - Beta - Norte", "72 - TI", "Portugal, Porto", "Artigo 19", "250.00"),
    (3, "100", "Obras", "Direto", "502 - Hospital B", "603 - Gama", "45 - Obras", "Portugal, Faro, Lagoa", "Artigo 24", "9999.00"),
    (4, "102", "Bens", "Direto", "502 - Hospital B", "", "30 - Papel", "", "", "80.00"),
    (5, "103", "Bens", "Concurso", "501 - Município A", "601 - Alfa, Lda | 604 - Delta", "30 - Papel",
     "Portugal, Braga, Fafe | Portugal, Porto, Maia", "Artigo 20", "400.00"),
    (6, "104", "Serviços", "Concurso", "503", "602 - Beta - Norte", "72 - TI", "Portugal, Porto", "Artigo 19", "50.00"),
]
COLUMNS = ["row_seq", "idcontrato", "tipoContrato", "tipoprocedimento", "adjudicante", "adjudicatarios", "cpv",
           "localExecucao", "fundamentacao", "precoContratual"]


@pytest.fixture(scope="module")
def rows(spark):
    df = spark.createDataFrame(GOLDEN, ", ".join(f"{c} {'long' if c == 'row_seq' else 'string'}" for c in COLUMNS))
    for c in SOURCE_FIELDS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return df.withColumn("source_file", F.lit("golden.tsv"))


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_natural_dimensions(rows):
    assert as_set(star.dim_buyer(rows)) == {("501", "Município A"), ("502", "Hospital B"), ("503", None)}
    assert as_set(star.dim_cpv(rows)) == {("30", "Papel"), ("72", "TI"), ("45", "Obras")}
    assert as_set(star.dim_supplier(rows)) == {("601", "Alfa, Lda"), ("602", "Beta - Norte"), ("603", "Gama")}
    assert as_set(star.dim_supplier_clean(rows)) == {("601", "Alfa, Lda"), ("602", "Beta - Norte"), ("603", "Gama"), ("604", "Delta")}


def test_bridges(rows):
    compat = {("100", "601"), ("101", "602"), ("100", "603"), ("103", "601"), ("104", "602")}
    assert as_set(star.bridge_supplier_first(rows)) == compat
    assert as_set(star.bridge_supplier_all(rows)) == compat | {("103", "604")}
    assert as_set(star.bridge_location(rows)) == {
        ("100", 1), ("101", 2), ("100", 3), ("102", 4), ("103", 5), ("103", 1), ("104", 2)
    }


def test_surrogate_dimensions(rows):
    assert as_set(star.dim_location(rows)) == {
        (1, "Portugal", "Porto", "Maia"), (2, "Portugal", "Porto", None), (3, "Portugal", "Faro", "Lagoa"),
        (4, "", None, None), (5, "Portugal", "Braga", "Fafe | Portugal"),
    }
    assert as_set(star.dim_location_clean(rows)) == {
        (1, "Portugal", "Porto", "Maia"), (2, "Portugal", "Porto", None), (3, "Portugal", "Faro", "Lagoa"),
        (4, "", None, None), (5, "Portugal", "Braga", "Fafe"),
    }
    assert as_set(star.dim_contract_type(rows)) == {
        (1, "Bens", "Direto"), (2, "Serviços", "Concurso"), (3, "Obras", "Direto"), (4, "Bens", "Concurso")
    }
    assert as_set(star.dim_legal_basis(rows)) == {(1, "Artigo 20"), (2, "Artigo 19"), (3, "Artigo 24"), (4, "")}


@pytest.mark.parametrize("builder", [star.fact_contract, star.fact_contract_clean])
def test_fact(rows, builder):
    fact = builder(rows)
    keys = {r["idcontrato"]: (r["idLocalizacao"], r["idTipoContrato"], r["idFundamentacao"]) for r in fact.collect()}
    assert keys == {"100": (1, 1, 1), "101": (2, 2, 2), "102": (4, 1, 4), "103": (5, 4, 1), "104": (2, 2, 2)}
    assert fact.agg(F.sum("precoContratual")).first()[0] == Decimal("1780.50")


def test_checks_find_planted_violations(rows):
    from flatstar.operators.checks import check_dependency, check_primary_key, null_counts

    buyers = star.dim_buyer(rows)
    nulls = {r["column_name"]: r["null_count"] for r in null_counts(buyers, "T_ADJUDICANTE", ["idAdjudicante", "NomeAdjudicante"]).collect()}
    assert nulls == {"idAdjudicante": 0, "NomeAdjudicante": 1}
    assert as_set(check_primary_key(rows, ["idcontrato"])) == {("100", 2)}
    names = rows.select(
        F.get(F.split("adjudicante", " - ", 2), 0).alias("code"), F.get(F.split("adjudicante", " - ", 2), 1).alias("name")
    )
    assert as_set(check_dependency(names, "buyer_name", "code", ["name"])) == {("buyer_name", "501", 2)}


def test_ids_do_not_depend_on_partitioning(rows):
    a = as_set(star.dim_location_clean(rows))
    b = as_set(star.dim_location_clean(rows.repartition(5)))
    c = as_set(star.dim_location_clean(rows.coalesce(1)))
    assert a == b == c
