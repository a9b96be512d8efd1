"""Music chart jobs over ``songs`` (chart rows) and ``artists``.

Songs join artists by name text.  One artist holds about a tenth of the chart
rows, so the jobs aggregate songs per name before any join: the hot name
collapses to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import folded_name
from ledgerflow.operators.counting import heavy_hitters, salted_count, top_k_counts
from ledgerflow.operators.joins import broadcast_if_small, join_with_strategy
from ledgerflow.operators.spelling import nearest_texts
from ledgerflow.sources.tables import read_table

# Artists count as popular above this many followers.
POPULAR_FOLLOWERS = 50_000_000
TOP_ARTISTS = 20
HEAVY_HITTER_SHARE = 0.01


def country_artist_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per artist country: artist rows and the greatest name in code-point order."""
    artists = read_table(spark, base_dir, "artists")
    return (artists.groupBy("country")
            .agg(F.count(F.lit(1)).alias("artist_rows"), F.max("name").alias("max_name")))


def popular_artist_duration(spark: SparkSession, base_dir: str, strategy: str = "auto",
                            preaggregate: bool = True) -> DataFrame:
    """Total song duration per artist name with more than fifty million followers.

    A song counts once per matching popular artist row.  With
    ``preaggregate`` the songs are summed per name and the popular artist rows
    counted per name before the join, and the total is their product, so the
    join sees one row per name on each side.  ``strategy`` picks the join:
    ``merge``, size-checked ``broadcast`` or ``auto``.
    """
    songs = read_table(spark, base_dir, "songs").select("artist_name", "song_duration")
    popular = (read_table(spark, base_dir, "artists").where(F.col("followers") > POPULAR_FOLLOWERS)
               .select(F.col("name").alias("artist_name")))
    if not preaggregate:
        joined = join_with_strategy(songs, popular, "artist_name", "inner", strategy)
        return joined.groupBy("artist_name").agg(F.sum("song_duration").alias("total_duration"))
    per_name = songs.groupBy("artist_name").agg(F.sum("song_duration").alias("duration"))
    listed = popular.groupBy("artist_name").agg(F.count(F.lit(1)).alias("listed"))
    joined = join_with_strategy(per_name, listed, "artist_name", "inner", strategy)
    return joined.select("artist_name", (F.col("duration") * F.col("listed")).alias("total_duration"))


def popular_artist_duration_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The popular-artist totals with a forced sort-merge join, songs summed per name before it."""
    return popular_artist_duration(spark, base_dir, strategy="merge")


def popular_artist_duration_broadcast(spark: SparkSession, base_dir: str) -> DataFrame:
    """The popular-artist totals joined row by row, broadcasting the artists once proven small."""
    return popular_artist_duration(spark, base_dir, strategy="broadcast", preaggregate=False)


def artist_song_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every artist id: chart songs under its name, mean and longest duration."""
    songs = read_table(spark, base_dir, "songs")
    per_name = (songs.where(F.col("artist_name").isNotNull()).groupBy("artist_name")
                .agg(F.count(F.lit(1)).alias("songs"), F.sum("song_duration").alias("total"),
                     F.count("song_duration").alias("timed"), F.max("song_duration").alias("max_duration")))
    artists = (read_table(spark, base_dir, "artists").select("artist_id", "name")
               .dropDuplicates(["artist_id"]))
    joined = artists.join(per_name, artists["name"] == per_name["artist_name"], "left")
    return joined.select(
        "artist_id", "name", F.coalesce("songs", F.lit(0)).cast("bigint").alias("songs"),
        (F.col("total").cast("double") / F.col("timed")).alias("avg_duration"), "max_duration")


def top_artist_frequencies(spark: SparkSession, base_dir: str, k: int = TOP_ARTISTS) -> DataFrame:
    """The ``k`` artist names with the most chart rows, ranked; NULL names form one group."""
    songs = read_table(spark, base_dir, "songs").select("artist_name")
    return top_k_counts(songs, "artist_name", k, count_name="songs", rank_name="rank")


def skew_safe_key_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact chart rows per artist name; each task counts its own rows first, so a hot name is no burden."""
    songs = read_table(spark, base_dir, "songs").select("artist_name")
    return songs.groupBy("artist_name").agg(F.count(F.lit(1)).alias("songs"))


def plain_key_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same count, as the plain side of the comparison with ``salted_key_count``."""
    return skew_safe_key_count(spark, base_dir)


def salted_key_count(spark: SparkSession, base_dir: str, salts: int = 16) -> DataFrame:
    """The same count by salted two-stage aggregation, to compare with the plain count."""
    songs = read_table(spark, base_dir, "songs").select("artist_name")
    return salted_count(songs, "artist_name", salts, out="songs")


def song_name_id_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each chart row labelled ``<title>-<id>``; untitled rows have a NULL label."""
    songs = read_table(spark, base_dir, "songs")
    return songs.select("song_id", F.concat("song_name", F.lit("-"), F.col("song_id").cast("string"))
                        .alias("label"))


def approx_top_artists(spark: SparkSession, base_dir: str,
                       min_share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Artist names holding at least ``min_share`` of named chart rows, with their row counts."""
    songs = read_table(spark, base_dir, "songs").select("artist_name")
    return (heavy_hitters(songs, "artist_name", min_share, out="approx_songs")
            .select("artist_name", F.col("approx_songs").cast("double")))


def unmatched_chart_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artist names of the chart that no listed artist has, their songs, and the listed name probably meant.

    A listed name is suggested when it alone is the same text apart from letter
    case and white space at its ends.
    """
    songs = read_table(spark, base_dir, "songs")
    per_name = songs.groupBy("artist_name").agg(F.count_distinct("song_id").alias("songs"))
    listed = read_table(spark, base_dir, "artists").select("name").distinct()
    unmatched = per_name.join(listed, F.col("artist_name") == F.col("name"), "left_anti")
    meant = (listed.groupBy(folded_name("name").alias("folded"))
             .agg(F.count("name").alias("names"), F.min("name").alias("suggested_name")).where("names = 1"))
    return (unmatched.join(meant, folded_name("artist_name") == F.col("folded"), "left")
            .select("artist_name", "songs", "suggested_name"))


def misspelt_chart_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart names that no listed artist has, with the listed names nearest in spelling and the songs under them.

    Names are compared without letter case and white space at their ends; two
    single-character edits are allowed.
    """
    songs = read_table(spark, base_dir, "songs").select("song_id", folded_name("artist_name").alias("chart_name")).where("chart_name != ''")
    charted = songs.groupBy("chart_name").agg(F.count_distinct("song_id").alias("songs"))
    listed = read_table(spark, base_dir, "artists").select(folded_name("name").alias("listed_name")).where("listed_name != ''").distinct()
    unlisted = charted.join(listed, F.col("chart_name") == F.col("listed_name"), "left_anti")
    near = nearest_texts(unlisted.select("chart_name"), listed).toDF("chart_name", "listed_name", "distance")
    return near.join(charted, "chart_name").select("chart_name", "listed_name", "distance", "songs")


def artist_weekly_chart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artists ranked by songs in each week, with their rank of the week before and their unbroken weeks.

    A rank follows from how many names have each number of songs, so no week is
    sorted by a single task.
    """
    songs = read_table(spark, base_dir, "songs").where("artist_name is not null")
    week = F.date_trunc("week", F.col("chart_date").cast("timestamp_ntz")).cast("date")
    weekly = songs.groupBy(week.alias("week_start"), "artist_name").agg(F.count_distinct("song_id").alias("songs"))
    better = Window.partitionBy("week_start").orderBy(F.desc("songs")).rowsBetween(Window.unboundedPreceding, -1)
    ranks, _ = broadcast_if_small(weekly.groupBy("week_start", "songs").agg(F.count(F.lit(1)).alias("names"))
                                  .select("week_start", "songs", (F.coalesce(F.sum("names").over(better), F.lit(0)) + 1).alias("rank")))
    weeks = Window.partitionBy("artist_name").orderBy("week_start")
    before = F.lag(F.struct("week_start", "rank")).over(weeks)
    unbroken = F.date_sub("week_start", F.row_number().over(weeks) * 7).alias("since")
    charted = weekly.join(ranks, ["week_start", "songs"]).select("*", before.alias("before"), unbroken)
    return charted.select("week_start", "artist_name", "songs", "rank",
                          F.when(F.date_add("before.week_start", 7) == F.col("week_start"), F.col("before.rank")).alias("previous_rank"),
                          F.row_number().over(Window.partitionBy("artist_name", "since").orderBy("week_start")).cast("long").alias("weeks_in_row"))
