"""Group loans into families linked by refinancing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.functions.delinquency import bad_flag
from snapmart.operators.components import find_component_roots
from snapmart.operators.skew import salted_join, collect_salts, add_salt
from snapmart.parameters import STANDARD_LABEL, LabelDefinition
from snapmart.sources.scratch import materialize


def build_loan_families(
    silver_df: DataFrame, definition: LabelDefinition = STANDARD_LABEL
) -> DataFrame:
    """Return each loan with its family, its own label and the family's worst label.

    A loan refinanced before its label month has no label of its own, but still gets an outcome
    from its family. Families are the connected components of the undirected `refinanced_from`
    graph, ignoring links to unknown loan IDs. `family_id` is the smallest loan ID in the family.
    """
    label = F.when(F.col("mob") == definition.mob, bad_flag(definition.dpd))
    loan_links_df = materialize(
        silver_df.filter(F.col("loan_id").isNotNull())
        .groupBy("loan_id", "refinanced_from")
        .agg(F.max(label).alias("label")),
        "loan-links",
    )
    loans_df = materialize(
        loan_links_df.groupBy("loan_id").agg(F.max("label").alias("own_label")), "loans"
    )
    edges_df = (
        loan_links_df.filter(F.col("refinanced_from").isNotNull())
        .join(
            loans_df.select(F.col("loan_id").alias("refinanced_from")),
            "refinanced_from",
            "semi",
        )
        .select("loan_id", "refinanced_from")
    )
    roots_df = find_component_roots(edges_df).withColumnRenamed("node", "loan_id")
    members_df = add_salt(
        loans_df.join(roots_df, "loan_id", "left").withColumn(
            "family_id", F.coalesce("root", "loan_id")
        ),
        "loan_id",
    )
    families_df = (
        members_df.groupBy("family_id")
        .agg(
            F.count("*").alias("size"),
            F.max("own_label").alias("worst"),
            collect_salts(),
        )
        .filter(F.col("size") > 1)
    )
    return salted_join(members_df, families_df, ["family_id"], "left").select(
        "loan_id",
        "family_id",
        F.coalesce("size", F.lit(1)).alias("family_size"),
        "own_label",
        F.coalesce("worst", "own_label").alias("family_label"),
    )
