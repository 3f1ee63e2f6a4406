"""Jobs returning the star's tables and the staged views of the export.

Each job reads the cell table `contract_rows` from a data folder and returns
a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.functions import as_null, repair_mojibake
from flatstar.operators.misspellings import similar_texts
from flatstar.plans import star
from flatstar.plans.quality import failures_per_field, typing_failures
from flatstar.plans.stage import SEQ, first_normal_form, typed_rows
from flatstar.session import materialize, scratch_dir
from flatstar.sources import read_table
from flatstar.sources.delimited import written


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contract_rows")


def stage_first_normal_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_normal_form(_rows(spark, data_dir))


def typed_contract_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed rows, and beside them how many values of each field have no typed form; returns the rows."""
    rows = _rows(spark, data_dir)
    tables = {"typed_rows": typed_rows(rows), "failures_per_field": failures_per_field(typing_failures(rows))}
    return written(spark, tables, out_dir or scratch_dir(spark, "typed-rows"))["typed_rows"]


def preview_first_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first `n` rows in file order, untouched; a distributed top-n on row_seq."""
    return _rows(spark, data_dir).orderBy(SEQ).limit(n)


def dim_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_buyer(_rows(spark, data_dir))


def dim_cpv(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_cpv(_rows(spark, data_dir))


def dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_supplier(_rows(spark, data_dir))


def bridge_supplier_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.bridge_supplier_first(_rows(spark, data_dir))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_location(_rows(spark, data_dir))


def dim_contract_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_contract_type(_rows(spark, data_dir))


def dim_legal_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_legal_basis(_rows(spark, data_dir))


def fact_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.fact_contract(_rows(spark, data_dir))


def dim_supplier_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_supplier_clean(_rows(spark, data_dir))


def bridge_supplier_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.bridge_supplier_all(_rows(spark, data_dir))


def dim_location_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_location_clean(_rows(spark, data_dir))


def bridge_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.bridge_location(_rows(spark, data_dir))


def fact_contract_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.fact_contract_clean(_rows(spark, data_dir))


def dim_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_district(_rows(spark, data_dir))


def dim_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_municipality(_rows(spark, data_dir))


def star_join(tables: dict[str, DataFrame]) -> DataFrame:
    """Follow a compat star's keys back to one wide row per contract.

    Suppliers are gathered into one sorted array per contract, so the price is
    never repeated across supplier rows.
    """
    fact = tables["T_FATO_CONTRATO"]
    suppliers = tables["T_CONTRATO_ADJUDICATARIO"].groupBy("idcontrato").agg(
        F.array_sort(F.collect_set("idAdjudicatario")).alias("supplier_codes")
    )
    wide = (
        fact.join(tables["T_ADJUDICANTE"], fact["idAdjudicante_FK"] == F.col("idAdjudicante"), "left")
        .join(tables["T_CPV"], fact["CodigoCPV_FK"] == F.col("CodigoCPV"), "left")
        .join(tables["T_LOCALIZACAO"], "idLocalizacao", "left")
        .join(tables["T_TIPO_CONTRATO"], "idTipoContrato", "left")
        .join(tables["T_FUNDAMENTACAO"], "idFundamentacao", "left")
        .join(suppliers, "idcontrato", "left")
    )
    return wide.select(
        "idcontrato",
        "dataPublicacao",
        "precoContratual",
        "NomeAdjudicante",
        "DescricaoCPV",
        "Pais",
        "Distrito",
        "Concelho",
        "tipoContrato",
        "tipoprocedimento",
        "fundamentacao",
        F.coalesce("supplier_codes", F.array().cast("array<string>")).alias("supplier_codes"),
    )


def contracts_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_join(star.compat_star(_rows(spark, data_dir)))


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read and rows of each compat star table, as one small union of counts."""
    rows = _rows(spark, data_dir)
    tables = {"contract_rows": rows, **star.compat_star(rows)}
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Official place codes --------------------------------------------------------


def attach_official_codes(locations: DataFrame, codes: DataFrame) -> DataFrame:
    """Add country, district and municipality codes; each level matched exactly on its own."""
    country = codes.filter(F.col("level") == "pais").select(
        F.col("country").alias("Pais"), F.col("place_code").alias("country_code")
    )
    district = codes.filter(F.col("level") == "distrito").select(
        F.col("country").alias("Pais"), F.col("district").alias("Distrito"), F.col("place_code").alias("district_code")
    )
    town = codes.filter(F.col("level") == "concelho").select(
        F.col("country").alias("Pais"),
        F.col("district").alias("Distrito"),
        F.col("municipality").alias("Concelho"),
        F.col("place_code").alias("municipality_code"),
    )
    return (
        locations.join(country, ["Pais"], "left")
        .join(district, ["Pais", "Distrito"], "left")
        .join(town, ["Pais", "Distrito", "Concelho"], "left")
        .select("idLocalizacao", "Pais", "Distrito", "Concelho", "country_code", "district_code", "municipality_code")
    )


def location_official_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    locations = star.dim_location_clean(_rows(spark, data_dir))
    return attach_official_codes(locations, read_table(spark, data_dir, "place_codes"))


def unmatched_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location members with a level missing from the code list, and how many contracts list them."""
    rows = _rows(spark, data_dir)
    locations = star.dim_location_clean(rows)
    coded = attach_official_codes(locations, read_table(spark, data_dir, "place_codes"))
    failed = (
        F.when(F.col("country_code").isNull(), F.lit("pais"))
        .when(F.col("Distrito").isNotNull() & F.col("district_code").isNull(), F.lit("distrito"))
        .when(F.col("Concelho").isNotNull() & F.col("municipality_code").isNull(), F.lit("concelho"))
    )
    bad = coded.withColumn("failed_level", failed).filter(F.col("failed_level").isNotNull())
    linked = star.bridge_location(rows, locations).groupBy("idLocalizacao").agg(
        F.count_distinct("idcontrato").alias("contracts")
    )
    return bad.join(linked, "idLocalizacao", "left").select(
        "idLocalizacao",
        "Pais",
        "Distrito",
        "Concelho",
        "failed_level",
        F.coalesce("contracts", F.lit(0)).cast("bigint").alias("contracts"),
    )


def suggested_codes(places: DataFrame, codes: DataFrame, most: int = 2) -> DataFrame:
    """The nearest official code of each place (Pais, Distrito, Concelho) within `most` edits, else NULL.

    Garbled names are repaired and case doesn't matter. Of codes that are
    equally near, the lowest is taken.
    """
    whole = lambda levels: F.lower(F.array_join(F.array(*levels), ", "))  # leaves NULL levels out
    places = places.withColumn("text", whole([repair_mojibake(c) for c in star.PLACE]))
    official = codes.select("place_code", whole([F.col(c) for c in ("country", "district", "municipality")]).alias("other"))
    near = similar_texts(places, official.select(F.col("other").alias("text")), most).join(official, "other")
    nearest = near.groupBy("text").agg(F.min(F.struct("distance", "place_code")).alias("best")).select("text", "best.*")
    return places.join(nearest, "text", "left").select("idLocalizacao", *star.PLACE, "place_code", "distance")


def suggest_place_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code for each place that matches none, if its name is nearly right."""
    places = materialize(unmatched_places(spark, data_dir))
    return suggested_codes(places, read_table(spark, data_dir, "place_codes"))


def repair_text_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and legal-basis texts garbled by a Latin-1 misreading, with their repair.

    Texts are counted first (a partial aggregation) and repaired once per
    distinct text.
    """
    rows = _rows(spark, data_dir)
    parts = None
    for field in ("localExecucao", "fundamentacao"):
        part = (
            rows.select(as_null(field).alias("original"))
            .filter(F.col("original").isNotNull())
            .groupBy("original")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(field).alias("field"), "original", "rows")
        )
        parts = part if parts is None else parts.unionByName(part)
    repaired = parts.withColumn("repaired", repair_mojibake("original"))
    return repaired.filter(F.col("repaired") != F.col("original")).select("field", "original", "repaired", "rows")


# Parameterised SQL -----------------------------------------------------------

CONTRACTS_BY_BUYER_SQL = """
SELECT f.idcontrato, f.dataPublicacao, f.precoContratual, b.NomeAdjudicante, c.DescricaoCPV
FROM T_FATO_CONTRATO f
LEFT JOIN T_ADJUDICANTE b ON b.idAdjudicante = f.idAdjudicante_FK
LEFT JOIN T_CPV c ON c.CodigoCPV = f.CodigoCPV_FK
WHERE f.idAdjudicante_FK = :buyer
  AND f.dataPublicacao IS NOT NULL
  AND f.dataPublicacao BETWEEN :date_from AND :date_to
"""


def register_star(tables: dict[str, DataFrame]) -> None:
    """Expose star tables to SQL under their table names (session-scoped views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run SQL with values bound as named parameters, never pasted into the text."""
    return spark.sql(sql, args=args or {})


def contracts_by_buyer(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    buyer: str,
    date_from: dt.date,
    date_to: dt.date,
) -> DataFrame:
    register_star({k: tables[k] for k in ("T_FATO_CONTRATO", "T_ADJUDICANTE", "T_CPV")})
    return run_sql(spark, CONTRACTS_BY_BUYER_SQL, {"buyer": buyer, "date_from": date_from, "date_to": date_to})


def busiest_buyer(rows: DataFrame) -> str | None:
    """The buyer code on most rows (ties by code), a sensible default parameter."""
    top = (
        rows.select(F.get(F.split(as_null("adjudicante"), " - ", 2), 0).alias("b"))
        .filter(F.col("b").isNotNull())
        .groupBy("b")
        .count()
        .orderBy(F.col("count").desc(), F.col("b"))
        .first()
    )
    return top["b"] if top else None


def sql_contracts_by_buyer(
    spark: SparkSession,
    data_dir: str,
    buyer: str | None = None,
    date_from: dt.date = dt.date(2024, 1, 1),
    date_to: dt.date = dt.date(2024, 1, 31),
) -> DataFrame:
    """One buyer's contracts published in [date_from, date_to] with buyer name and category."""
    rows = _rows(spark, data_dir)
    if buyer is None:
        buyer = busiest_buyer(rows) or ""
    # The statement asks for no place, type or legal basis, so the fact needs no numbered keys.
    tables = {"T_FATO_CONTRATO": star.fact_base(rows), "T_ADJUDICANTE": star.dim_buyer(rows), "T_CPV": star.dim_cpv(rows)}
    return contracts_by_buyer(spark, tables, buyer, date_from, date_to)
