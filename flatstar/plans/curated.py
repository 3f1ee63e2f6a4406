"""The analysis-ready contract table, and the dashboard's totals over it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.functions import as_null, code_of, items, repair_mojibake, to_date_strict, to_duration, to_price
from flatstar.operators import first_per_key
from flatstar.plans.stage import SEQ
from flatstar.schema import SOURCE_FIELDS
from flatstar.session import materialize, scratch_dir
from flatstar.sources import read_table
from flatstar.sources.delimited import written

MONEY = "decimal(28,2)"
LEVELS = ["country", "district", "municipality"]
DIMENSIONS = ["month", "district", "division", "procedure"]


def _date(text: Column) -> Column:
    """yyyy-MM-dd or dd/MM/yyyy, if that day exists."""
    turned = F.when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(text, "dd/MM/yyyy"))
    return F.coalesce(to_date_strict(text), turned)


def _bare(text: Column) -> Column:
    """`text` in lower case, without white space around it."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def _levels(parts: Column) -> Column:
    """Names of a place's levels, as they are compared."""
    return F.transform(parts, _bare)


def place_codes_of(cells: DataFrame, codes: DataFrame) -> DataFrame:
    """(localExecucao, place_codes) of each distinct cell: the codes of its items in cell order, without repeats."""
    known = codes.select(_levels(F.filter(F.array(*LEVELS), lambda x: x.isNotNull())).alias("place"), "place_code")
    known = known.groupBy("place").agg(F.min("place_code").alias("place_code"))
    listed = cells.select("localExecucao").distinct().select("localExecucao", F.posexplode(items("localExecucao")).alias("at", "item"))
    found = listed.withColumn("place", _levels(F.split("item", ", "))).join(known, "place")
    in_order = F.array_sort(F.collect_list(F.struct("at", "place_code"))).place_code
    return found.groupBy("localExecucao").agg(F.array_distinct(in_order).alias("place_codes"))


def curated(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """One typed row per contract with an id, from its first row.

    Garbled text is repaired first. Dates may be written in either order and
    prices with a comma. Lists of suppliers and places keep cell order and may
    be empty. Places get their official codes once per distinct cell.
    """
    own = rows.select(SEQ, *SOURCE_FIELDS).filter(as_null("idcontrato").isNotNull())
    first = first_per_key(own, ["idcontrato"], [SEQ]).select(*(repair_mojibake(as_null(c)).alias(c) for c in SOURCE_FIELDS))
    none = F.array().cast("array<string>")
    suppliers = F.filter(F.transform(items("adjudicatarios"), lambda item: code_of(item)), lambda code: code != "")
    typed = materialize(first.select(
        "idcontrato",
        _date(F.col("dataPublicacao")).alias("dataPublicacao"),
        _date(F.col("dataCelebracaoContrato")).alias("dataCelebracaoContrato"),
        to_price(F.regexp_replace("precoContratual", r"^(-?[0-9]+),([0-9]+)\z", "$1.$2")).alias("precoContratual"),
        to_duration("prazoExecucao").alias("prazoExecucao"),
        code_of("adjudicante").alias("buyer_code"),
        code_of("cpv").alias("cpv_code"),
        _bare(F.col("tipoprocedimento")).alias("procedure"),
        F.coalesce(F.array_distinct(suppliers), none).alias("supplier_codes"),
        "localExecucao",
    ))
    places = place_codes_of(typed.filter("localExecucao is not null"), codes)
    return typed.join(places, "localExecucao", "left").select(
        *(c for c in typed.columns if c != "localExecucao"), F.coalesce("place_codes", none).alias("place_codes")
    )


def value_cube(contracts: DataFrame, codes: DataFrame) -> DataFrame:
    """Contracts and their value for each combination of month, district, division and procedure, with all subtotals.

    `contracts` comes from `curated`. A contract in several districts counts in
    each, but once in the totals that don't name a district.
    """
    district = F.when(F.col("level") == "distrito", F.col("place_code")).when(F.col("level") == "concelho", F.col("parent_code"))
    districts = codes.select("place_code", district.alias("district")).filter("district is not null")
    code = F.col("cpv_code")
    facts = contracts.select(
        "idcontrato", F.trunc("dataPublicacao", "month").alias("month"), F.when(F.length(code) >= 2, F.substring(code, 1, 2)).alias("division"), "procedure", "precoContratual"
    )
    placed = contracts.select("idcontrato", F.explode("place_codes").alias("place_code")).join(districts, "place_code").select("idcontrato", "district").distinct()

    def totals(rows: DataFrame, fixed: list[str]) -> DataFrame:
        free = [d for d in DIMENSIONS if d != "district"]
        sets = [[*fixed, *(d for i, d in enumerate(free) if n >> i & 1)] for n in range(8)]
        named = [F.when(F.grouping(d) == 0, d) for d in DIMENSIONS if d in free or fixed]
        every = [*free, *fixed]
        out = rows.groupingSets(sets, *every).agg(
            F.concat_ws(",", *named).alias("dims"), F.count(F.lit(1)).alias("contracts"), F.sum("precoContratual").cast(MONEY).alias("total_value")
        )
        return out if fixed else out.withColumn("district", F.lit(None).cast("string"))

    cube = totals(facts, []).unionByName(totals(facts.join(placed, "idcontrato", "left"), ["district"]))
    return cube.select("dims", *DIMENSIONS, "contracts", "total_value")


def curated_contracts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the analysis-ready contract table as Parquet and return it."""
    table = curated(read_table(spark, data_dir, "contract_rows"), read_table(spark, data_dir, "place_codes"))
    return written(spark, {"curated_contracts": table}, out_dir or scratch_dir(spark, "curated"))["curated_contracts"]


def contract_value_cube(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the dashboard's totals as Parquet and return them."""
    codes = read_table(spark, data_dir, "place_codes")
    table = value_cube(curated(read_table(spark, data_dir, "contract_rows"), codes), codes)
    return written(spark, {"contract_value_cube": table}, out_dir or scratch_dir(spark, "value-cube"))["contract_value_cube"]
