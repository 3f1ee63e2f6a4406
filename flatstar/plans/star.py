"""Star-schema builders over an export cell table.

Two variants share one set of dimension builders:

* compat: what the original flat-to-star script computes. Multi-valued
  cells are not exploded: the supplier cell is split once into code and
  name, and a place cell is split only at ', ' (later places stay inside
  the municipality).
* clean: what the design asks for. Every supplier and every place of a
  multi-valued cell becomes a member, with bridges to both, and the fact's
  place key names the first place listed.

All dimensions and bridges are built from every row, repeats included,
before the fact keeps the first row per contract. Text compares exactly.
Each builder of one dimension is a lazy plan that reads only the columns it
needs. A fact or a whole star takes its dimensions from `dimensions`, which
finds the members of all of them in one pass and writes those down.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatstar.functions import as_empty, as_null, code_of, items, level, name_of
from flatstar.operators import first_per_key, lookup_key, number_by_first_seen
from flatstar.plans.stage import SEQ, filled, first_normal_form, typed
from flatstar.schema import STAR_TABLES
from flatstar.session import materialize

PLACE = ["Pais", "Distrito", "Concelho"]
TYPE_PAIR = ["tipoContrato", "tipoprocedimento"]


def _natural_dimension(rows: DataFrame, cell: str, code: str, name: str, drop_empty: bool) -> DataFrame:
    """One row per code of a `code - name` cell with the name of its lowest-row_seq row."""
    v = as_empty(cell)
    parts = rows.select(SEQ, code_of(v).alias(code), name_of(v).alias(name))
    if drop_empty:
        parts = parts.filter(F.col(code) != "")
    return parts.groupBy(code).agg(F.min_by(name, SEQ).alias(name))


def dim_buyer(rows: DataFrame) -> DataFrame:
    return _natural_dimension(rows, "adjudicante", "idAdjudicante", "NomeAdjudicante", False)


def dim_cpv(rows: DataFrame) -> DataFrame:
    return _natural_dimension(rows, "cpv", "CodigoCPV", "DescricaoCPV", False)


def dim_supplier(rows: DataFrame) -> DataFrame:
    """Compat supplier dimension: the whole cell split once, empty codes dropped."""
    return _natural_dimension(rows, "adjudicatarios", "idAdjudicatario", "NomeAdjudicatario", True)


def bridge_supplier_first(rows: DataFrame) -> DataFrame:
    """Distinct (contract, first-listed supplier code) pairs with a non-empty code."""
    f = rows.select(
        as_empty("idcontrato").alias("idcontrato"),
        code_of(as_empty("adjudicatarios")).alias("idAdjudicatario"),
    )
    return f.filter(F.col("idAdjudicatario") != "").distinct()


def _surrogate(stage: DataFrame, cols: list[str], id_name: str, order: list[str] | None = None) -> DataFrame:
    return number_by_first_seen(stage, cols, order or [SEQ], id_name)


def dim_location(rows: DataFrame) -> DataFrame:
    """Compat location dimension: the staged triples, numbered by first appearance."""
    return _surrogate(first_normal_form(rows).select(SEQ, *PLACE), PLACE, "idLocalizacao")


def dim_contract_type(rows: DataFrame) -> DataFrame:
    return _surrogate(filled(rows).select(SEQ, *TYPE_PAIR), TYPE_PAIR, "idTipoContrato")


def dim_legal_basis(rows: DataFrame) -> DataFrame:
    return _surrogate(filled(rows).select(SEQ, "fundamentacao"), ["fundamentacao"], "idFundamentacao")


# Clean-mode members -------------------------------------------------------


def supplier_items(rows: DataFrame) -> DataFrame:
    """One row per supplier item of every present supplier cell: row_seq, pos, contract, code, name."""
    present = rows.select(
        SEQ,
        as_empty("idcontrato").alias("idcontrato"),
        as_null("adjudicatarios").alias("_cell"),
    ).filter(F.col("_cell").isNotNull())
    exploded = present.select(SEQ, "idcontrato", F.posexplode(items("_cell")).alias("pos", "_item"))
    return exploded.select(
        SEQ,
        "pos",
        "idcontrato",
        code_of("_item").alias("idAdjudicatario"),
        name_of("_item").alias("NomeAdjudicatario"),
    ).filter(F.col("idAdjudicatario") != "")


def dim_supplier_clean(rows: DataFrame) -> DataFrame:
    """Every supplier of every cell; the name comes from its earliest item."""
    it = supplier_items(rows)
    return it.groupBy("idAdjudicatario").agg(
        F.min_by("NomeAdjudicatario", F.struct(SEQ, "pos")).alias("NomeAdjudicatario")
    )


def bridge_supplier_all(rows: DataFrame) -> DataFrame:
    return supplier_items(rows).select("idcontrato", "idAdjudicatario").distinct()


def place_items(rows: DataFrame) -> DataFrame:
    """One row per place item of every row ('' when missing is one item), split into levels."""
    cells = rows.select(SEQ, as_empty("idcontrato").alias("idcontrato"), as_empty("localExecucao").alias("_cell"))
    exploded = cells.select(SEQ, "idcontrato", F.posexplode(items("_cell")).alias("pos", "_item"))
    return exploded.select(
        SEQ,
        "pos",
        "idcontrato",
        level("_item", 0).alias("Pais"),
        level("_item", 1).alias("Distrito"),
        level("_item", 2).alias("Concelho"),
    )


def dim_location_clean(rows: DataFrame) -> DataFrame:
    return _surrogate(place_items(rows), PLACE, "idLocalizacao", [SEQ, "pos"])


def bridge_location(rows: DataFrame, locations: DataFrame | None = None) -> DataFrame:
    """Distinct (contract, place id) pairs over every place item of every row."""
    locations = locations if locations is not None else dim_location_clean(rows)
    pairs = place_items(rows).select("idcontrato", *PLACE).distinct()
    return lookup_key(pairs, locations, PLACE, "idLocalizacao").select("idcontrato", "idLocalizacao").distinct()


def dim_district(rows: DataFrame) -> DataFrame:
    """Snowflake level: (country, district) pairs numbered by first appearance."""
    it = place_items(rows).filter(F.col("Distrito").isNotNull())
    return _surrogate(it, ["Pais", "Distrito"], "idDistrito", [SEQ, "pos"])


def dim_municipality(rows: DataFrame, districts: DataFrame | None = None) -> DataFrame:
    """Snowflake level: full place paths with a municipality, pointing to their district."""
    districts = districts if districts is not None else dim_district(rows)
    it = place_items(rows).filter(F.col("Concelho").isNotNull())
    towns = _surrogate(it, PLACE, "idConcelho", [SEQ, "pos"])
    return lookup_key(towns, districts, ["Pais", "Distrito"], "idDistrito").select(
        "idConcelho", "idDistrito", "Concelho"
    )


# Several dimensions from one pass --------------------------------------------

#: Numbered dimensions: their id and their columns.
SURROGATES = {
    "T_LOCALIZACAO": ("idLocalizacao", PLACE),
    "T_TIPO_CONTRATO": ("idTipoContrato", TYPE_PAIR),
    "T_FUNDAMENTACAO": ("idFundamentacao", ["fundamentacao"]),
}

#: Dimensions keyed by a code of the export: the cell, the code and the name.
NATURALS = {
    "T_ADJUDICANTE": ("adjudicante", "idAdjudicante", "NomeAdjudicante"),
    "T_ADJUDICATARIO": ("adjudicatarios", "idAdjudicatario", "NomeAdjudicatario"),
    "T_CPV": ("cpv", "CodigoCPV", "DescricaoCPV"),
}


def dimensions(rows: DataFrame, tables: Sequence[str], every_item: bool = False) -> dict[str, DataFrame]:
    """The named dimensions, all from one pass over `rows`.

    The pass groups whole cells and keeps where each first appears. These
    distinct cells are written once; splitting, naming and numbering then read
    only them. With `every_item` each supplier and place of a cell is a member
    (the clean star), otherwise the cell is one member.
    """

    def cell(table: str) -> Column:
        found = {**{t: [n[0]] for t, n in NATURALS.items()}, "T_LOCALIZACAO": ["localExecucao"]}.get(table) or SURROGATES[table][1]
        a, b = [as_empty(c) for c in found] if len(found) == 2 else [as_empty(found[0]), F.lit(None).cast("string")]
        return F.struct(F.lit(table).alias("table"), a.alias("a"), b.alias("b"))

    found = rows.select(SEQ, F.explode(F.array(*[cell(t) for t in tables])).alias("m")).select(SEQ, "m.*")
    cells = materialize(found.groupBy("table", "a", "b").agg(F.min(SEQ).alias(SEQ)))
    built = {}
    for table in tables:
        own = cells.filter(F.col("table") == table)
        split = every_item and table in ("T_LOCALIZACAO", "T_ADJUDICATARIO")
        own = own.select(SEQ, F.posexplode(items("a")).alias("pos", "a")) if split else own.withColumn("pos", F.lit(0))
        if table in NATURALS:
            _, code, name = NATURALS[table]
            parts = own.select(SEQ, "pos", code_of("a").alias(code), name_of("a").alias(name))
            parts = parts.filter(F.col(code) != "") if table == "T_ADJUDICATARIO" else parts
            built[table] = parts.groupBy(code).agg(F.min_by(name, F.struct(SEQ, "pos")).alias(name))
        else:
            key, cols = SURROGATES[table]
            values = [level("a", i) for i in range(3)] if table == "T_LOCALIZACAO" else [F.col("a"), F.col("b")]
            placed = own.select(SEQ, "pos", *[v.alias(c) for v, c in zip(values, cols)])
            built[table] = number_by_first_seen(placed, cols, [SEQ, "pos"], key)
    return built


# Facts ---------------------------------------------------------------------

FACT_COLUMNS = [name for name, _, _ in STAR_TABLES["T_FATO_CONTRATO"]]


def fact_base(rows: DataFrame, first_place_only: bool = False) -> DataFrame:
    """First row per contract id ('' when missing), staged and typed, before key lookups."""
    stage = first_normal_form(rows, first_place_only=first_place_only)
    first = first_per_key(stage, ["idcontrato"], [SEQ])
    return first.select(
        "idcontrato",
        "objectoContrato",
        typed("dataPublicacao").alias("dataPublicacao"),
        typed("dataCelebracaoContrato").alias("dataCelebracaoContrato"),
        typed("precoContratual").alias("precoContratual"),
        typed("prazoExecucao").alias("prazoExecucao"),
        "ProcedimentoCentralizado",
        "DescrAcordoQuadro",
        "idAdjudicante_FK",
        "CodigoCPV_FK",
        *PLACE,
        *TYPE_PAIR,
        "fundamentacao",
    )


def _resolve(rows: DataFrame, dims: dict[str, DataFrame], every_item: bool, stored: DataFrame | None = None) -> DataFrame:
    missing = [name for name in SURROGATES if name not in dims]
    dims = {**dims, **(dimensions(rows, missing, every_item) if missing else {})}
    fact = fact_base(rows, first_place_only=every_item)
    if stored is not None:  # before the lookups, while the rows still lie by contract
        fact = fact.join(stored.select("idcontrato"), "idcontrato", "left_anti")
    for name, (key, cols) in SURROGATES.items():
        fact = lookup_key(fact, dims[name], cols, key)
    return fact.select(*FACT_COLUMNS)


def fact_contract(rows: DataFrame, dims: dict[str, DataFrame] | None = None, stored: DataFrame | None = None) -> DataFrame:
    """Compat fact: first row per contract with typed measures and five foreign keys, without contracts that are `stored`."""
    return _resolve(rows, dims or {}, every_item=False, stored=stored)


def fact_contract_clean(rows: DataFrame, dims: dict[str, DataFrame] | None = None) -> DataFrame:
    """Clean fact: as the compat fact, but the place key names the first place listed."""
    return _resolve(rows, dims or {}, every_item=True)


def compat_dimensions(rows: DataFrame) -> dict[str, DataFrame]:
    """The seven non-fact tables of the compat star, by table name."""
    return {**dimensions(rows, [*NATURALS, *SURROGATES]), "T_CONTRATO_ADJUDICATARIO": bridge_supplier_first(rows)}


def compat_star(rows: DataFrame) -> dict[str, DataFrame]:
    """All eight compat tables; the fact reuses the dimensions."""
    dims = compat_dimensions(rows)
    return {"T_FATO_CONTRATO": fact_contract(rows, dims), **dims}


def clean_dimensions(rows: DataFrame) -> dict[str, DataFrame]:
    """The clean star's six dimensions: the compat ones with every supplier and place."""
    return dimensions(rows, [*NATURALS, *SURROGATES], every_item=True)


def clean_star(rows: DataFrame, dims: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The nine clean tables: fact, six dimensions (`dims` if given) and the bridges to suppliers and places."""
    dims = dims or clean_dimensions(rows)
    return {
        "T_FATO_CONTRATO": fact_contract_clean(rows, dims),
        **dims,
        "T_CONTRATO_ADJUDICATARIO": bridge_supplier_all(rows),
        "T_CONTRATO_LOCALIZACAO": bridge_location(rows, dims["T_LOCALIZACAO"]),
    }


def relational_contracts(rows: DataFrame) -> DataFrame:
    """CONTRATOS of the seven-table design: legal basis inline, no contract-type key."""
    f = filled(rows)
    first = first_per_key(f, ["idcontrato"], [SEQ])
    return first.select(
        "idcontrato",
        typed("dataPublicacao").alias("dataPublicacao"),
        typed("dataCelebracaoContrato").alias("dataCelebracaoContrato"),
        typed("precoContratual").alias("precoContratual"),
        typed("prazoExecucao").alias("prazoExecucao"),
        "objectoContrato",
        "fundamentacao",
        "ProcedimentoCentralizado",
        "DescrAcordoQuadro",
        code_of("adjudicante").alias("idAdjudicante"),
        code_of("cpv").alias("cpv"),
    )


def relational_dimensions(rows: DataFrame) -> dict[str, DataFrame]:
    """The four dimensions of the alternative relational design, from one pass."""
    dims = dimensions(rows, [*NATURALS, "T_LOCALIZACAO"], every_item=True)
    names = {"ADJUDICANTES": "T_ADJUDICANTE", "CPV_CODIGOS": "T_CPV", "ADJUDICATARIOS": "T_ADJUDICATARIO", "LOCALIZACOES": "T_LOCALIZACAO"}
    return {name: dims[table] for name, table in names.items()}


def relational_tables(rows: DataFrame, dims: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The seven tables of the alternative relational design, with its dimensions (`dims` if given)."""
    dims = dims or relational_dimensions(rows)
    return {
        "CONTRATOS": relational_contracts(rows),
        **dims,
        "CONTRATOS_ADJUDICATARIOS": bridge_supplier_all(rows),
        "CONTRATOS_LOCALIZACOES": bridge_location(rows, dims["LOCALIZACOES"]),
    }
