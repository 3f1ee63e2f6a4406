"""Entity and similarity analytics: supplier consortia, near-duplicate awards, name variants,
and a learned category for contracts without one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatstar.functions import as_empty, code_of, name_of
from flatstar.operators.graph import connected_components, star_edges
from flatstar.operators.similarity import near_duplicate_groups
from flatstar.plans import star
from flatstar.plans.stage import SEQ, first_versions
from flatstar.session import materialize
from flatstar.sources import read_table


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contract_rows")


def supplier_consortium_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers linked, directly or through others, by appearing together in a supplier cell."""
    items = star.supplier_items(_rows(spark, data_dir)).select(SEQ, "idAdjudicatario").distinct()
    edges = star_edges(items, SEQ, "idAdjudicatario")
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("supplier_code"), F.col("component").alias("group_id"), "group_size"
    )


def near_duplicate_descriptions(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Contracts whose descriptions are near-identical (estimated Jaccard of word 3-grams).

    Digit runs are masked before comparison, so awards of the same goods under
    different process numbers group together. One row per contract in a group
    of two or more, with the group's smallest contract id, its size, the
    contract's buyer code and description.
    """
    first = first_versions(_rows(spark, data_dir), ["objectoContrato", "adjudicante"])
    docs = materialize(first.filter(F.col("objectoContrato").isNotNull()))
    groups = near_duplicate_groups(docs, "idcontrato", "objectoContrato", threshold=threshold)
    return groups.join(docs, "idcontrato").select(
        "idcontrato",
        "group_id",
        "group_size",
        code_of("adjudicante").alias("buyer_code"),
        "objectoContrato",
    )


def buyer_name_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entity per buyer code: every spelling of its name, and a single display name.

    Spellings are grouped under their tax code; the display name is the
    spelling on most rows, ties going to the one seen first. `name_key` is a
    case-, accent- and spacing-insensitive form that shows which spellings
    differ only in those respects.
    """
    rows = _rows(spark, data_dir)
    v = as_empty("adjudicante")
    names = rows.select(SEQ, code_of(v).alias("buyer_code"), name_of(v).alias("name_variant")).filter(
        (F.col("buyer_code") != "") & F.col("name_variant").isNotNull()
    )
    per = names.groupBy("buyer_code", "name_variant").agg(
        F.count(F.lit(1)).alias("rows"), F.min(SEQ).alias("first_row_seq")
    )
    w = Window.partitionBy("buyer_code").orderBy(F.col("rows").desc(), F.col("first_row_seq").asc())
    ranked = per.withColumn("_r", F.row_number().over(w))
    display = ranked.filter(F.col("_r") == 1).select("buyer_code", F.col("name_variant").alias("display_name"))
    counts = per.groupBy("buyer_code").agg(F.count(F.lit(1)).alias("variants"))
    key = F.regexp_replace(
        F.lower(F.translate("name_variant", "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇáàâãäéèêëíìîïóòôõöúùûüç",
                            "AAAAAEEEEIIIIOOOOOUUUUCaaaaaeeeeiiiiooooouuuuc")),
        r"[^a-z0-9]+",
        " ",
    )
    return (
        per.join(display, "buyer_code")
        .join(counts, "buyer_code")
        .select("buyer_code", "name_variant", F.trim(key).alias("name_key"), "rows", "display_name", "variants")
    )


def cpv_division_from_description(spark: SparkSession, data_dir: str, holdout_digit: str = "7") -> DataFrame:
    """Predict the two-character category division of a contract from its description.

    A multinomial naive Bayes model over hashed counts of words and word
    pairs (Spark ML, trained and applied as distributed jobs) learns from contracts with a category,
    except a held-out set (ids ending in `holdout_digit`) kept for measuring
    accuracy. Returns a prediction for every unlabeled or held-out contract.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer

    first = first_versions(_rows(spark, data_dir), ["objectoContrato", "cpv"])
    docs = first.select(
        "idcontrato",
        F.coalesce("objectoContrato", F.lit("")).alias("text"),
        F.when(F.col("cpv").isNotNull(), F.substring(code_of("cpv"), 1, 2)).alias("division"),
    )
    docs = materialize(docs)
    held = F.col("idcontrato").endswith(holdout_digit)
    train = docs.filter(F.col("division").isNotNull() & ~held)
    score = docs.filter(F.col("division").isNull() | held)
    indexer = StringIndexer(inputCol="division", outputCol="label").fit(train)
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            NGram(n=2, inputCol="words", outputCol="pairs"),
            SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
            HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 16),
            NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.1),
        ]
    )
    model = pipeline.fit(indexer.transform(train))
    predicted = model.transform(score)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_division", labels=indexer.labels)
    return to_label.transform(predicted).select("idcontrato", "predicted_division")
