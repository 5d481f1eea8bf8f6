"""The graph of amendments and repeals between acts, derived from citations in catalogued titles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.functions.citations import extract_cited_acts
from civicmill.operators.graphs import connected_components, nearest_sinks
from civicmill.operators.joins import lookup
from civicmill.sources.scratch import materialize


def extract_amendment_links(notices: DataFrame) -> DataFrame:
    """Materialize the distinct edges from each catalogued act (``source``) to the acts it amends (``target``).

    A title that amends no other act gives a null ``target``, so that every catalogued act appears.
    """
    amended_acts = F.array_remove(
        extract_cited_acts("title", after="amending "), F.col("celex")
    )
    edges = notices.filter("celex <> ''").select(
        F.col("celex").alias("source"), F.explode_outer(amended_acts).alias("target")
    )
    return materialize(edges.distinct())


def compute_amendment_depths(edges: DataFrame) -> DataFrame:
    """Return each act's nearest base act (one that amends nothing) and its distance in edges, or nulls if none."""
    base_acts = nearest_sinks(edges.dropna()).withColumnRenamed("node", "celex")
    return lookup(_build_act_vertices(edges), base_acts, ["celex"]).selectExpr(
        "celex",
        "int(if(amends, distance, 0)) AS depth",
        "if(amends, sink, celex) AS base_celex",
    )


def find_act_families(edges: DataFrame) -> DataFrame:
    """Assign each act to a family: its weakly connected component, labelled with the smallest CELEX number."""
    components = connected_components(edges.dropna()).toDF("celex", "family")
    sizes = components.groupBy("family").agg(F.count("*").alias("n_others"))
    acts = lookup(_build_act_vertices(edges), components, ["celex"]).withColumn(
        "family", F.coalesce("family", "celex")
    )
    return lookup(acts, sizes, ["family"]).selectExpr(
        "celex", "family", "zeroifnull(n_others) + 1 AS family_size", "catalogued"
    )


def compute_act_statuses(notices: DataFrame) -> DataFrame:
    """Return each catalogued act's status, amendment count, last amending act and first repealing act, if any.

    First and last are determined by CELEX number, which starts with the year.
    """

    def extract_effects(verb: str) -> Column:
        cited_acts = F.array_remove(
            extract_cited_acts("title", after=f"{verb} "), F.col("celex")
        )
        return F.transform(
            cited_acts,
            lambda act: F.struct(act.alias("celex"), F.lit(verb).alias("verb")),
        )

    catalogued_marker = F.array(F.struct("celex", F.lit("catalogued").alias("verb")))
    effects = notices.filter("celex <> ''").select(
        F.col("celex").alias("actor"),
        F.inline(
            F.concat(
                catalogued_marker,
                extract_effects("amending"),
                extract_effects("repealing"),
            )
        ),
    )
    acts = effects.groupBy("celex").agg(
        F.expr("bool_or(verb = 'catalogued') AS catalogued"),
        F.expr("count(DISTINCT if(verb = 'amending', actor, NULL)) AS n_amendments"),
        F.expr("max(if(verb = 'amending', actor, NULL)) AS last_amended_by"),
        F.expr("min(if(verb = 'repealing', actor, NULL)) AS repealed_by"),
    )
    status = (
        F.when(F.col("repealed_by").isNotNull(), "repealed")
        .when(F.col("n_amendments") > 0, "amended")
        .otherwise("unchanged")
    )
    return acts.filter("catalogued").select(
        "celex",
        status.alias("status"),
        "n_amendments",
        "last_amended_by",
        "repealed_by",
    )


def _build_act_vertices(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr(
        "stack(2, source, true, target IS NOT NULL, target, false, false) AS (celex, catalogued, amends)"
    )
    return (
        endpoints.dropna()
        .groupBy("celex")
        .agg(
            F.bool_or("catalogued").alias("catalogued"),
            F.bool_or("amends").alias("amends"),
        )
    )
