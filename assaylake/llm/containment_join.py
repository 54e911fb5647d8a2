"""An exact set containment join between token sets and templates, based on PPJoin (Xiao et al., 2008).

Tokens are globally ordered by ascending corpus frequency. Three filters then prune nearly all pairs
before verification, with no false negatives:

- **Prefix.** A matching set contains a token from the template's prefix (all but its last ``needed - 1`` tokens).
- **Length.** The set has at least ``needed`` tokens.
- **Position.** The set has enough tokens after the last shared prefix token to reach the required overlap.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylake.operators.hot_keys import skew_join
from assaylake.sources.scratch import Scratch, materialize


def compute_token_frequencies(sets_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return each template ``token`` with its ``frequency``, the number of sets that contain it."""
    set_tokens_df = sets_df.selectExpr("explode(tokens) AS token", "true AS in_set")
    return (
        set_tokens_df.union(templates_df.selectExpr("explode(tokens)", "false"))
        .groupBy("token")
        .agg(
            F.count_if("in_set").alias("frequency"),
            F.bool_and("in_set").alias("in_no_template"),
        )
        .filter("NOT in_no_template")
        .drop("in_no_template")
    )


def _explode_ordered_tokens(
    df: DataFrame, key: str, frequencies_df: DataFrame
) -> DataFrame:
    """Explode to one row per token found in any template. ``behind`` counts such tokens that follow it in its set."""
    tokens_df = skew_join(
        df.withColumn("token", F.explode("tokens")).drop("tokens"),
        frequencies_df,
        ["token"],
        "inner",
    )
    frequency_window = Window.partitionBy(key).orderBy(
        F.desc("frequency"), F.desc("token")
    )
    return tokens_df.withColumn(
        "behind", F.row_number().over(frequency_window) - 1
    ).drop("frequency")


def find_candidate_pairs(
    sets_df: DataFrame, templates_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the (``set_no``, ``template_no``) pairs that pass the prefix, length and position filters."""
    frequencies_df = scratch.keep(compute_token_frequencies(sets_df, templates_df))
    ordered_df = _explode_ordered_tokens(
        templates_df.select("template_no", "needed", "tokens"),
        "template_no",
        frequencies_df,
    )
    prefixes_df = scratch.keep(ordered_df.filter("behind >= needed - 1").drop("behind"))
    # Few sets share a token with any prefix, so filter to those before sorting their tokens.
    probes_df = sets_df.selectExpr(
        "set_no", "size(tokens) AS length", "explode(tokens) AS token"
    )
    min_overlap_df = prefixes_df.groupBy("token").agg(F.min("needed").alias("needed"))
    matched_df = skew_join(probes_df, min_overlap_df, ["token"], "inner").filter(
        "length >= needed"
    )
    matched_df = scratch.keep(matched_df.select("set_no").distinct())
    candidate_tokens_df = _explode_ordered_tokens(
        sets_df.select("set_no", "tokens").join(matched_df, "set_no", "left_semi"),
        "set_no",
        frequencies_df,
    )
    return (
        skew_join(candidate_tokens_df, prefixes_df, ["token"], "inner")
        .groupBy("set_no", "template_no", "needed")
        .agg(F.expr("count(*) + min(behind) AS reachable"))
        .filter("reachable >= needed")
        .select("set_no", "template_no")
    )


def containment_join(sets_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return every (set, template) pair whose token ``overlap`` meets the template's ``needed`` threshold.

    Both inputs must be materialized, with a unique ``set_no`` or ``template_no`` and an array of distinct
    ``tokens``. ``needed`` must be at least 1. The other columns of both inputs are returned with each pair.
    """
    with Scratch(sets_df.sparkSession) as scratch:
        pairs_df = scratch.keep(
            find_candidate_pairs(sets_df, templates_df, scratch)
        ).join(sets_df, "set_no")
        pairs_df = skew_join(
            pairs_df,
            templates_df.withColumnRenamed("tokens", "wanted"),
            ["template_no"],
            "inner",
        )
        verified_df = pairs_df.withColumn(
            "overlap", F.size(F.array_intersect("tokens", "wanted"))
        ).filter("overlap >= needed")
        return materialize(verified_df.drop("tokens", "wanted"))
