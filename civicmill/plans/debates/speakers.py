"""Speaker and debate statistics, speaker affiliations and turn-taking centrality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.functions.dates import parse_dotted_date
from civicmill.functions.text import count_words
from civicmill.operators.aggregates import latest_per_key, share_of_total
from civicmill.operators.graphs import page_rank
from civicmill.operators.joins import lookup, join_as_of
from civicmill.sources.scratch import materialize

AFFILIATION_COLUMNS = ["country", "political_group", "national_party"]

# The relative rank error of the approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def summarise_speaker_activity(speeches: DataFrame) -> DataFrame:
    """Return speech, debate and word counts, first and last day, and main language per identified speaker."""
    debate_day = parse_dotted_date("debate_date")
    return (
        speeches.filter("mepid <> ''")
        .groupBy("mepid")
        .agg(
            F.count("*").alias("n_speeches"),
            F.count_distinct("ep_agenda_item").alias("n_debates"),
            F.sum(count_words("text")).alias("n_words"),
            F.min(debate_day).alias("first_day"),
            F.max(debate_day).alias("last_day"),
            F.mode(_null_if_empty("lg"), deterministic=True).alias("main_language"),
        )
    )


def summarise_debates(speeches: DataFrame) -> DataFrame:
    """Count speeches, identified speakers, groups, languages and words for each debate with at least one speech."""
    enriched = speeches.withColumns(
        {"debate_day": parse_dotted_date("debate_date"), "n_words": count_words("text")}
    )
    distinct_columns = {"n_speakers": "mepid", "n_groups": "pp", "n_languages": "lg"}
    # Each collected set is bounded by one file, which was parsed whole, and is complete before the shuffle.
    return enriched.groupBy("path", "ep_agenda_item", "debate_day").agg(
        F.count("*").alias("n_speeches"),
        *[
            F.size(F.collect_set(_null_if_empty(column))).alias(name)
            for name, column in distinct_columns.items()
        ],
        F.sum("n_words").alias("n_words"),
    )


def compute_monthly_group_shares(speeches: DataFrame) -> DataFrame:
    """Return each group's speech, speaker and word counts and its share of all words, per debate month."""
    with_month = speeches.withColumn(
        "debate_month", F.trunc(parse_dotted_date("debate_date"), "month")
    )
    totals = (
        with_month.dropna(subset="debate_month")
        .groupBy("debate_month", "pp")
        .agg(
            F.count("*").alias("n_speeches"),
            F.count_distinct(_null_if_empty("mepid")).alias("n_speakers"),
            F.sum(count_words("text")).alias("n_words"),
        )
    )
    return share_of_total(totals, "n_words", "word_share", within=["debate_month"])


def estimate_length_quantiles(speeches: DataFrame) -> DataFrame:
    """Return the maximum speech length and approximate quantiles per group and language, using mergeable sketches."""
    lengths = speeches.select(
        "pp", "lg", F.nullifzero(F.length("text")).alias("length")
    )
    stats = lengths.groupBy("pp", "lg").agg(
        F.count("length").alias("n_speeches"),
        F.max("length").alias("max_length"),
        F.percentile_approx("length", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantiles = {
        f"p{percentile}_length": F.col("quantiles")[i]
        for i, percentile in enumerate((50, 90, 99))
    }
    return stats.filter("n_speeches > 0").withColumns(quantiles).drop("quantiles")


def with_affiliation(corpus: DataFrame, members: DataFrame) -> DataFrame:
    """As-of join each speech to its speaker's latest listed affiliation on or before the debate day."""
    affiliations = members.filter(F.col("member_id").isNotNull()).select(
        F.col("member_id").cast("string").alias("mepid"),
        F.col("fetched_at").cast("date").alias("debate_day"),
        F.col("fetched_at").alias("listed_at"),
        *AFFILIATION_COLUMNS,
        "feed_id",
        "member_no",
    )
    latest_per_day = latest_per_key(
        affiliations, ["mepid", "debate_day"], ["listed_at", "feed_id", "member_no"]
    )
    speeches = corpus.select(
        "urn", "mepid", parse_dotted_date("debate_date").alias("debate_day")
    )
    return join_as_of(
        speeches, latest_per_day.drop("feed_id", "member_no"), ["mepid"], "debate_day"
    )


def compute_centrality(
    decoded: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute speaker PageRank, where each speech adds an edge to the previous speaker in the same debate.

    Decoded files preserve speech order, so consecutive speakers can be paired without a sort.
    """
    debates = decoded.select(F.array_remove("speeches.mepid", "").alias("source"))
    turns = debates.withColumn(
        "target", F.array_prepend("source", F.lit(None).cast("string"))
    )
    pairs = turns.select(F.inline(F.arrays_zip("source", "target"))).dropna(
        subset="source"
    )
    pairs = materialize(
        pairs.groupBy("source", "target").agg(F.count("*").alias("weight"))
    )

    edges = pairs.filter("source <> target")
    scores = page_rank(
        pairs.select(F.col("source").alias("node")).distinct(),
        edges,
        iterations,
        damping,
    )
    in_degrees = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("followed")
    )
    return lookup(scores, in_degrees, ["node"]).select(
        F.col("node").alias("mepid"),
        F.zeroifnull("followed").alias("times_followed"),
        "score",
    )


def _null_if_empty(column: str) -> Column:
    return F.nullif(column, F.lit(""))
