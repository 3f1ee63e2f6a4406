"""Analytical reports over the contract export: spend rankings, mixes, profiles.

Every report starts from the first version of each contract (its
lowest-row_seq row, typed) unless it is defined over the star. Rankings use
`orderBy(...).limit(k)`, which Spark plans as a per-partition top-k merged
once, never a global sort or a single-partition window over all rows.
Shares divide by a scalar subquery total rather than joining a one-row frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatstar.functions import code_of, first_item, items, name_of
from flatstar.operators import first_per_key
from flatstar.plans import star
from flatstar.plans.stage import SEQ, first_normal_form, first_versions, typed
from flatstar.sources import read_table

MONEY = "decimal(28,2)"


def _zero():
    return F.lit(0).cast(MONEY)


def contract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contract_rows")


def _money_sum(c: str = "precoContratual"):
    return F.sum(c).cast(MONEY)


def _money_sum_or_zero(c: str = "precoContratual"):
    return F.coalesce(F.sum(c), _zero()).cast(MONEY)


def _top(df: DataFrame, k: int, order: list) -> DataFrame:
    """Ranks 1..k of `df` by `order`; the limit runs as a distributed top-k."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def contract_suppliers(first: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Distinct (contract, supplier code) pairs of first versions; '' codes dropped.

    `carry` names per-contract columns (such as the price) kept on each pair,
    which saves joining the pairs back to their contracts.
    """
    carry = carry or []
    it = first.select("idcontrato", *carry, F.explode(items(F.col("adjudicatarios"))).alias("_item"))
    return (
        it.select("idcontrato", *carry, code_of("_item").alias("supplier_code"))
        .filter(F.col("supplier_code") != "")
        .distinct()
    )


# Flagship ------------------------------------------------------------------


def value_by_place_and_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts and money per (country, district, procedure type) over the compat star.

    The star's fact keys its first row's place triple and type pair, and a
    dimension id maps back to exactly that triple or pair, so grouping the
    first staged row of each contract on its own place and procedure gives the
    star join's result without resolving and re-joining the keys: one shuffle
    to keep the first row per contract, one partial aggregation.
    """
    stage = first_normal_form(contract_rows(spark, data_dir))
    first = first_per_key(
        stage.select(SEQ, "idcontrato", "Pais", "Distrito", "tipoprocedimento", "precoContratual"),
        ["idcontrato"],
        [SEQ],
    )
    priced = first.withColumn("precoContratual", typed("precoContratual"))
    return priced.groupBy("Pais", "Distrito", "tipoprocedimento").agg(
        F.count(F.lit(1)).alias("contracts"),
        _money_sum().alias("total_value"),
    )


# Rankings and matrices -------------------------------------------------------


def top_buyers_by_value(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    rows = contract_rows(spark, data_dir)
    first = first_versions(rows, ["adjudicante", "precoContratual"])
    per = (
        first.withColumn("buyer_code", code_of("adjudicante"))
        .filter(F.col("buyer_code").isNotNull())
        .groupBy("buyer_code")
        .agg(F.count(F.lit(1)).alias("contracts"), _money_sum_or_zero().alias("total_value"))
    )
    top = _top(per, k, [F.col("total_value").desc(), F.col("buyer_code").asc()])
    names = star.dim_buyer(rows).withColumnRenamed("idAdjudicante", "buyer_code")
    return top.join(names, "buyer_code", "left").select(
        "rank", "buyer_code", F.col("NomeAdjudicante").alias("buyer_name"), "contracts", "total_value"
    )


def top_suppliers_by_value(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    rows = contract_rows(spark, data_dir)
    first = first_versions(rows, ["adjudicatarios", "precoContratual"])
    priced = contract_suppliers(first, ["precoContratual"])
    per = priced.groupBy("supplier_code").agg(
        F.count(F.lit(1)).alias("contracts"), _money_sum_or_zero().alias("total_value")
    )
    top = _top(per, k, [F.col("total_value").desc(), F.col("supplier_code").asc()])
    names = star.dim_supplier_clean(rows).withColumnRenamed("idAdjudicatario", "supplier_code")
    return top.join(names, "supplier_code", "left").select(
        "rank", "supplier_code", F.col("NomeAdjudicatario").alias("supplier_name"), "contracts", "total_value"
    )


def buyer_supplier_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    first = first_versions(contract_rows(spark, data_dir), ["adjudicante", "adjudicatarios", "precoContratual"])
    buyers = first.withColumn("buyer_code", code_of("adjudicante")).filter(F.col("buyer_code").isNotNull())
    pairs = contract_suppliers(buyers, ["buyer_code", "precoContratual"])
    return pairs.groupBy("buyer_code", "supplier_code").agg(
        F.count(F.lit(1)).alias("contracts"), _money_sum_or_zero().alias("total_value")
    )


def supplier_concentration_by_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each buyer depends on a single supplier.

    Per buyer, over the value credited to its suppliers (a contract's price
    counts in full for every supplier on it, as in buyer_supplier_spend): the
    number of suppliers, the credited value, the Herfindahl-Hirschman index
    (sum of squared supplier shares, 1.0 for a single supplier) and the top
    supplier with its share; ties go to the smaller supplier code. Index and
    shares are NULL when the credited value is not positive.

    One partial aggregation over the (buyer, supplier) totals, with no window,
    so a buyer holding a large part of the rows costs one row per map task.
    """
    spend = buyer_supplier_spend(spark, data_dir)
    v = F.col("total_value").cast("double")
    per = spend.groupBy("buyer_code").agg(
        F.count(F.lit(1)).alias("suppliers"),
        F.sum("total_value").alias("supplier_value"),
        F.sum(v * v).alias("_squares"),
        F.sum(v).alias("_total"),
        F.min(F.struct((-F.col("total_value")).alias("_neg"), F.col("supplier_code"))).alias("_top"),
    )
    positive = F.col("_total") > 0
    return per.select(
        "buyer_code",
        "suppliers",
        "supplier_value",
        F.when(positive, F.col("_squares") / (F.col("_total") * F.col("_total"))).alias("hhi"),
        F.col("_top.supplier_code").alias("top_supplier_code"),
        F.when(positive, (-F.col("_top._neg")).cast("double") / F.col("_total")).alias("top_supplier_share"),
    )


def buyer_procedure_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    first = first_versions(contract_rows(spark, data_dir), ["adjudicante", "tipoprocedimento"])
    per = (
        first.select(code_of("adjudicante").alias("buyer_code"), F.col("tipoprocedimento").alias("procedure"))
        .filter(F.col("buyer_code").isNotNull())
        .groupBy("buyer_code", "procedure")
        .agg(F.count(F.lit(1)).alias("contracts"))
    )
    total = F.sum("contracts").over(Window.partitionBy("buyer_code"))
    return per.withColumn("share", F.col("contracts") / total)


def framework_agreement_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    first = first_versions(contract_rows(spark, data_dir), ["adjudicante", "DescrAcordoQuadro", "precoContratual"])
    return (
        first.filter(F.col("DescrAcordoQuadro").isNotNull())
        .groupBy(F.col("DescrAcordoQuadro").alias("agreement"))
        .agg(
            F.count(F.lit(1)).alias("contracts"),
            F.count_distinct(code_of("adjudicante")).alias("buyers"),
            _money_sum_or_zero().alias("total_value"),
        )
    )


def framework_expiry_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value placed under each framework agreement by month, and how many months it still runs.

    `share` is the agreement's part of all framework value of the month. Agreements that have
    expired or are not in the register keep their rows; `months_left` is negative after the end.
    """
    placed = _dated(spark, data_dir, ["DescrAcordoQuadro", "precoContratual"]).filter(F.col("DescrAcordoQuadro").isNotNull())
    by_month = placed.groupBy(code_of("DescrAcordoQuadro").alias("agreement_code"), "month").agg(
        F.count(F.lit(1)).alias("contracts"), _money_sum_or_zero().alias("total_value")
    )
    totals = by_month.groupBy("month").agg(F.sum("total_value").alias("_all"))
    register = read_table(spark, data_dir, "framework_agreements").select("agreement_code", "end_date")
    months = lambda c: F.year(c) * 12 + F.month(c)
    return by_month.join(totals, "month").join(register, "agreement_code", "left").select(
        "agreement_code", "month", "contracts", "total_value",
        F.try_divide(F.col("total_value").cast("double"), F.col("_all").cast("double")).alias("share"),
        "end_date", (months("end_date") - months("month")).cast("int").alias("months_left"),
    )


def split_award_suspects(
    spark: SparkSession, data_dir: str, threshold: str = "20000.00", lower: str = "15000.00", gap_days: int = 7
) -> DataFrame:
    """Runs of contracts of one buyer and category priced just below the direct-award threshold.

    A contract published at most `gap_days` after the one before it belongs to the same run; runs
    of two or more are returned. Only prices from `lower` up to the threshold count.
    """
    price = F.col("precoContratual")
    near = _dated(spark, data_dir, ["adjudicante", "cpv", "dataPublicacao", "precoContratual"]).filter(
        (price >= F.lit(lower).cast("decimal(18,2)")) & (price < F.lit(threshold).cast("decimal(18,2)"))
        & F.col("adjudicante").isNotNull() & F.col("cpv").isNotNull()
    ).select(code_of("adjudicante").alias("buyer_code"), code_of("cpv").alias("cpv_code"), "idcontrato", "dataPublicacao", "precoContratual")
    # Runs are found among days, of which a buyer and category have few however many contracts they have.
    pair = ["buyer_code", "cpv_code"]
    days = near.groupBy(*pair, "dataPublicacao").agg(
        F.count(F.lit(1)).alias("n"), F.sum("precoContratual").alias("value"), F.collect_list("idcontrato").alias("ids")
    )
    in_order = Window.partitionBy(*pair).orderBy("dataPublicacao")
    begins = F.coalesce(F.date_diff("dataPublicacao", F.lag("dataPublicacao").over(in_order)) > gap_days, F.lit(True))
    runs = days.withColumn("_begins", begins.cast("int")).withColumn("_run", F.sum("_begins").over(in_order))
    return runs.groupBy(*pair, "_run").agg(
        F.min("dataPublicacao").alias("first_date"), F.max("dataPublicacao").alias("last_date"), F.sum("n").alias("contracts"),
        F.sum("value").cast("decimal(28,2)").alias("total_value"), F.array_sort(F.flatten(F.collect_list("ids"))).alias("contract_ids"),
    ).filter("contracts >= 2").drop("_run")


def centralised_share_by_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    first = first_versions(contract_rows(spark, data_dir), ["adjudicante", "ProcedimentoCentralizado"])
    per = (
        first.select(
            code_of("adjudicante").alias("buyer_code"),
            (F.col("ProcedimentoCentralizado") == "Sim").alias("_central"),
        )
        .filter(F.col("buyer_code").isNotNull())
        .groupBy("buyer_code")
        .agg(F.count(F.lit(1)).alias("contracts"), F.count_if(F.coalesce("_central", F.lit(False))).alias("centralised"))
    )
    return per.withColumn("share", F.col("centralised") / F.col("contracts"))


def multi_supplier_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts whose first version lists two or more distinct supplier codes.

    The codes come from one cell, so collecting them per contract is bounded
    by the size of a single cell.
    """
    first = first_versions(contract_rows(spark, data_dir), ["adjudicatarios", "precoContratual"])
    codes = first.select(
        "idcontrato",
        "precoContratual",
        F.array_sort(
            F.array_distinct(
                F.filter(F.transform(items(F.col("adjudicatarios")), lambda x: code_of(x)), lambda c: c != "")
            )
        ).alias("supplier_codes"),
    )
    return codes.filter(F.size("supplier_codes") >= 2).select(
        "idcontrato",
        F.size("supplier_codes").cast("int").alias("supplier_count"),
        "supplier_codes",
        "precoContratual",
    )


def duration_profile_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, lower median, mean and max of execution days per contract type.

    The median is exact: percentile_disc keeps one counter per distinct
    duration in a group, merged across tasks, not the group's rows.
    """
    first = first_versions(contract_rows(spark, data_dir), ["tipoContrato", "prazoExecucao"])
    days = first.filter(F.col("prazoExecucao").isNotNull())
    return days.groupBy("tipoContrato").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.min("prazoExecucao").alias("min_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY prazoExecucao)").cast("bigint").alias("median_days"),
        F.avg("prazoExecucao").cast("double").alias("mean_days"),
        F.max("prazoExecucao").alias("max_days"),
    )


# Dashboard measures ----------------------------------------------------------


def _dated(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    first = first_versions(contract_rows(spark, data_dir), ["dataPublicacao", *columns])
    return first.filter(F.col("dataPublicacao").isNotNull()).withColumn(
        "month", F.trunc("dataPublicacao", "month")
    )


def monthly_contract_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _dated(spark, data_dir, ["precoContratual"])
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("contracts"), _money_sum().alias("total_value"))
    )


def monthly_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _dated(spark, data_dir, ["adjudicante"])
        .groupBy("month")
        .agg(F.count_distinct(code_of("adjudicante")).alias("active_buyers"))
    )


def monthly_framework_share(spark: SparkSession, data_dir: str) -> DataFrame:
    dated = _dated(spark, data_dir, ["adjudicante", "DescrAcordoQuadro"])
    buyer = code_of("adjudicante")
    per = dated.groupBy("month").agg(
        F.count_distinct(buyer).alias("active_buyers"),
        F.count_distinct(F.when(F.col("DescrAcordoQuadro").isNotNull(), buyer)).alias("framework_buyers"),
    )
    return per.withColumn(
        "share", F.when(F.col("active_buyers") > 0, F.col("framework_buyers") / F.col("active_buyers"))
    )


def monthly_avg_contract_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _dated(spark, data_dir, ["precoContratual"])
        .groupBy("month")
        .agg(
            F.count("precoContratual").alias("priced_contracts"),
            F.avg(F.col("precoContratual").cast("double")).alias("avg_value"),
        )
    )


def month_over_month(monthly: DataFrame, measure: str = "total_value") -> DataFrame:
    """Percent change from the calendar month immediately before; NULL after a gap or a zero.

    The previous month is found by an equi-join on add_months, so a missing
    month yields NULL rather than the change from an older month.
    """
    prev = monthly.select(
        F.add_months("month", 1).alias("month"), F.col(measure).alias("previous_total")
    )
    joined = monthly.select("month", measure).join(prev, "month", "left")
    change = F.when(
        (F.col("previous_total") != 0) & F.col(measure).isNotNull(),
        F.lit(100.0)
        * (F.col(measure).cast("double") - F.col("previous_total").cast("double"))
        / F.col("previous_total").cast("double"),
    )
    return joined.select("month", measure, "previous_total", change.alias("pct_change"))


def monthly_value_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_over_month(monthly_contract_value(spark, data_dir))


def monthly_value_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken monthly series from the first to the last month; empty months are zero."""
    monthly = monthly_contract_value(spark, data_dir)
    span = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return months.join(monthly, "month", "left").select(
        "month",
        F.coalesce("contracts", F.lit(0)).cast("bigint").alias("contracts"),
        F.coalesce("total_value", _zero()).cast(MONEY).alias("total_value"),
    )


def kpi_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four headline cards for the latest month, with the change from the month before."""
    dated = _dated(spark, data_dir, ["adjudicante", "DescrAcordoQuadro", "precoContratual"])
    buyer = code_of("adjudicante")
    monthly = dated.groupBy("month").agg(
        _money_sum().alias("total_value"),
        F.count_distinct(buyer).alias("active_buyers"),
        F.count_distinct(F.when(F.col("DescrAcordoQuadro").isNotNull(), buyer)).alias("framework_buyers"),
        F.avg(F.col("precoContratual").cast("double")).alias("avg_value"),
    )
    change = month_over_month(monthly).select("month", "pct_change")
    latest = monthly.orderBy(F.col("month").desc()).limit(1)
    return latest.join(change, "month", "left").select(
        "month",
        "total_value",
        "pct_change",
        "active_buyers",
        F.when(F.col("active_buyers") > 0, F.col("framework_buyers") / F.col("active_buyers")).alias(
            "framework_share"
        ),
        "avg_value",
    )


def cpv_division_share(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Share of value of the k largest category divisions, the rest as 'Other'."""
    first = first_versions(contract_rows(spark, data_dir), ["cpv", "precoContratual"])
    code = code_of("cpv")
    priced = first.filter(F.col("precoContratual").isNotNull()).select(
        F.when(F.length(code) >= 2, F.substring(code, 1, 2)).alias("division"), "precoContratual"
    )
    per = priced.groupBy("division").agg(F.sum("precoContratual").alias("total_value"))
    ranked = per.withColumn(
        "_rank",
        F.when(
            F.col("division").isNotNull(),
            F.row_number().over(
                Window.partitionBy(F.col("division").isNull()).orderBy(
                    F.col("total_value").desc(), F.col("division").asc()
                )
            ),
        ),
    )
    grouped = ranked.select(
        F.when(F.col("_rank") <= k, F.col("division")).otherwise(F.lit("Other")).alias("division"),
        "total_value",
    )
    out = grouped.groupBy("division").agg(F.sum("total_value").cast(MONEY).alias("total_value"))
    grand = priced.select(F.sum("precoContratual").cast("double")).scalar()
    return out.select("division", "total_value", F.try_divide(F.lit(100.0) * F.col("total_value").cast("double"), grand).alias("share_pct"))


def monthly_commitments(spark: SparkSession, data_dir: str, longest: int = 36_500) -> DataFrame:
    """What each buyer has committed by month, every contract's price spread evenly over the days it runs.

    Contracts without a signing date, price or duration are left out, and so are
    those that run for no day or over `longest` days, or past the year 9999.
    """
    first = first_versions(contract_rows(spark, data_dir), ["adjudicante", "dataCelebracaoContrato", "precoContratual", "prazoExecucao"])
    days, start = F.col("prazoExecucao"), F.col("dataCelebracaoContrato")
    fits = days.between(1, longest) & (F.datediff(F.lit("9999-12-31").cast("date"), start) >= days - 1) & F.col("precoContratual").isNotNull()
    runs = first.filter(fits).select(
        code_of("adjudicante").alias("buyer_code"), start.alias("start"), F.date_add(start, (days - 1).cast("int")).alias("end"), F.col("precoContratual").cast("double").alias("price"), days.alias("days")
    )
    month = F.sequence(F.trunc("start", "month"), F.trunc("end", "month"), F.expr("interval 1 month"))
    by_month = runs.select("*", F.explode(month).alias("month"))
    inside = F.datediff(F.least("end", F.last_day("month")), F.greatest("start", "month")) + 1
    return by_month.groupBy("buyer_code", "month").agg(F.count(F.lit(1)).alias("contracts"), F.sum(F.col("price") * inside / F.col("days")).alias("committed_value"))


WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def weekday_signings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts signed on each weekday, Monday (1) to Sunday (7), zero when none."""
    first = first_versions(contract_rows(spark, data_dir), ["dataCelebracaoContrato"])
    per = (
        first.filter(F.col("dataCelebracaoContrato").isNotNull())
        .groupBy((F.weekday("dataCelebracaoContrato") + 1).alias("weekday"))
        .agg(F.count(F.lit(1)).alias("contracts"))
    )
    days = spark.range(1, 8).select(F.col("id").cast("int").alias("weekday"))
    names = F.array(*[F.lit(n) for n in WEEKDAYS])
    return days.join(per, "weekday", "left").select(
        "weekday",
        F.element_at(names, F.col("weekday")).alias("weekday_name"),
        F.coalesce("contracts", F.lit(0)).cast("bigint").alias("contracts"),
    )


def procedure_share(spark: SparkSession, data_dir: str) -> DataFrame:
    first = first_versions(contract_rows(spark, data_dir), ["tipoprocedimento"])
    per = first.groupBy(F.col("tipoprocedimento").alias("procedure")).agg(F.count(F.lit(1)).alias("contracts"))
    total = first.select(F.count(F.lit(1))).scalar()
    return per.withColumn("pct", F.lit(100.0) * F.col("contracts") / total)


def recent_contracts(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    first = first_versions(
        contract_rows(spark, data_dir),
        ["dataPublicacao", "adjudicante", "adjudicatarios", "cpv", "precoContratual", "tipoprocedimento"],
    )
    latest = (
        first.filter(F.col("dataPublicacao").isNotNull())
        .orderBy(F.col("dataPublicacao").desc(), F.col("idcontrato").asc())
        .limit(n)
    )
    return latest.select(
        "idcontrato",
        "dataPublicacao",
        name_of("adjudicante").alias("buyer_name"),
        name_of(first_item("adjudicatarios")).alias("supplier_name"),
        name_of("cpv").alias("cpv_description"),
        "precoContratual",
        F.col("tipoprocedimento").alias("procedure"),
    )


# Estimates -------------------------------------------------------------------


def approx_distinct_suppliers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct suppliers per month (1% relative standard error)."""
    dated = _dated(spark, data_dir, ["adjudicatarios"])
    codes = dated.select("month", F.explode(items(F.col("adjudicatarios"))).alias("_item")).select(
        "month", code_of("_item").alias("code")
    ).filter(F.col("code") != "")
    return codes.groupBy("month").agg(
        F.approx_count_distinct("code", rsd=0.01).cast("double").alias("suppliers_estimate")
    )


def approx_price_quantiles_by_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greenwald-Khanna quantile sketches of price per procedure type (rank error 1/10000)."""
    first = first_versions(contract_rows(spark, data_dir), ["tipoprocedimento", "precoContratual"])
    priced = first.filter(F.col("precoContratual").isNotNull())
    q = F.percentile_approx(F.col("precoContratual").cast("double"), [0.5, 0.9, 0.99], 10000)
    per = priced.groupBy(F.col("tipoprocedimento").alias("procedure")).agg(
        F.count(F.lit(1)).alias("contracts"), q.alias("_q")
    )
    return per.select(
        "procedure",
        "contracts",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_top_cpv_codes(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Category codes held by at least `min_share` of contracts.

    Per-code counts are a partial aggregation whose state is one counter per
    code, cheaper than a sketch at this cardinality, so the reported counts are
    exact (well inside the allowed error).
    """
    first = first_versions(contract_rows(spark, data_dir), ["cpv"])
    coded = first.filter(F.col("cpv").isNotNull()).select(code_of("cpv").alias("cpv_code"))
    n = coded.select(F.count(F.lit(1))).scalar()
    per = coded.groupBy("cpv_code").agg(F.count(F.lit(1)).alias("contracts_estimate"))
    return per.filter(F.col("contracts_estimate") >= F.lit(min_share) * n)
