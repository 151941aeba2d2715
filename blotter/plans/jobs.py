"""The analysis jobs, each a function of a session and a data folder.

A data folder holds the raw tables (see :mod:`blotter.sources.tables`).
Every job reads what it needs from there and returns a lazy DataFrame; the
caller decides whether to collect, write or explain it. Jobs whose purpose
includes writing files write them under the session's output folder (see
:mod:`blotter.session`) before returning.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators import codes as codes_op
from blotter.operators import (
    clustering, concepts, dedup, forecasting, hotspots, locations, offenses, outbreaks, profiles, repeats, search, smoothing,
    suggestions, textrank, tokens,
)
from blotter.operators import holtwinters as hw
from blotter.operators.tables import sort_rows, table_difference
from blotter.functions.dates import week_start
from blotter.session import cut, new_run_folder
from blotter.sources import incident_lines as lines_src
from blotter.sources.extract import extract_rows
from blotter.sources.sinks import write_json, write_parquet, write_text_lines
from blotter.sources.tables import (
    CLUSTER_SEEDS,
    EXTRACT_LINES,
    INCIDENT_LINES,
    OFFENSE_CODES,
    SEARCH_REQUESTS,
    WORD_VECTORS,
    read_lines,
    read_table,
    spread,
)
from blotter.sources.word_vectors import word_vectors


def incident_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir, INCIDENT_LINES)


def typed(spark: SparkSession, data_dir: str, extra_columns: list[str] | None = None) -> DataFrame:
    return lines_src.typed_incidents(incident_lines(spark, data_dir), extra_columns)


# ---------------------------------------------------------------- ingest


def incident_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed incidents from the raw export lines, written as a table.

    Returns the written table, so later stages start from the files rather
    than from the parsing lineage.
    """
    folder = write_parquet(typed(spark, data_dir), new_run_folder(spark, "incidents"))
    return spark.read.parquet(folder)


def incident_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines the typed ingest rejects with the reason, written as a table."""
    rejected = lines_src.quarantined_lines(incident_lines(spark, data_dir))
    folder = write_parquet(rejected, new_run_folder(spark, "quarantine"))
    return spark.read.parquet(folder)


def export_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: accepted and rejected lines, late lines and the largest lag."""
    return lines_src.export_lateness(incident_lines(spark, data_dir))


def export_headers(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """The header line of every export file, read from the raw scan."""
    return lines_src.file_headers(read_table(spark, data_dir, INCIDENT_LINES))


def incident_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote-aware CSV reading of the export lines."""
    return lines_src.csv_scan(incident_lines(spark, data_dir), export_headers(spark, data_dir))


def ingest_path_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines accepted by only one of the two readers."""
    return lines_src.ingest_path_difference(incident_lines(spark, data_dir), export_headers(spark, data_dir))


def incident_preview(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """The first typed incidents in file order, ranked from 1."""
    first = typed(spark, data_dir).orderBy("line_id").limit(rows)
    return first.select(
        F.row_number().over(Window.orderBy("line_id")).cast("int").alias("rank"),
        "line_id", "id", "offense_code", "offense_code_group", "year", "month",
        "day", "hour", "street", "latitude", "longitude",
    )


def sort_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed incidents in date order (year, month, day, hour), nulls first, then file order."""
    return sort_rows(typed(spark, data_dir), ["year", "month", "day", "hour", "line_id"])


# ---------------------------------------------------------------- dedup and codes


def dedup_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed incident per incident number, the first in file order."""
    return dedup.keep_first(typed(spark, data_dir), ["id"], ["line_id"])


def dedup_offense_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name per offense code, with conflict counts."""
    return dedup.dedup_offense_codes(read_table(spark, data_dir, OFFENSE_CODES))


def incident_code_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated CSV incidents fully outer-joined to deduplicated codes.

    The join reads the deduplicated incidents twice (matched rows, then the
    codes no incident uses), so they are written once and read back rather
    than parsed and shuffled twice.
    """
    scan = incident_csv_scan(spark, data_dir).select(
        "line_id", "INCIDENT_NUMBER", "OFFENSE_CODE", "OFFENSE_CODE_GROUP", "DISTRICT", "Lat", "Long"
    )
    deduplicated = dedup.keep_first(scan, ["INCIDENT_NUMBER"], ["line_id"])
    first = spark.read.parquet(write_parquet(deduplicated, new_run_folder(spark, "incidents_by_number")))
    codes = dedup.keep_first(read_table(spark, data_dir, OFFENSE_CODES), ["code"], ["name"])
    return codes_op.incident_code_join(first, codes)


def unmatched_offense_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes used by incidents but not listed, and listed but never used."""
    scan = incident_csv_scan(spark, data_dir)
    return codes_op.unmatched_offense_codes(
        scan.select("OFFENSE_CODE"), read_table(spark, data_dir, OFFENSE_CODES)
    )


MERGED_COLUMNS = [
    "id", "offense_code", "line_id", "received_at", "offense_code_group",
    "offense_description", "district", "year", "month", "day", "hour",
    "day_of_week", "street", "latitude", "longitude", "occurred_on",
]


def merge_exports(lines: DataFrame, current: str | None = None) -> str:
    """Merge the incidents of export ``lines`` into the table listed in folder ``current``.

    Returns the folder that lists the merged table's parts, for
    :func:`blotter.operators.dedup.read_merged`. Only the new lines and the
    parts that hold their keys are read and written anew; the others are
    shared with the table before, which stays as it was. Rows keep their file
    and line, so a file that comes late, or twice, never replaces newer rows.
    """
    spark = lines.sparkSession
    updates = lines_src.typed_incidents(lines, ["received_at", "file_name", "line_no"])
    return dedup.merge_into_parts(updates, new_run_folder(spark, "merged_incidents"), current)


def incident_merge_upsert(spark: SparkSession, data_dir: str, current: str | None = None) -> DataFrame:
    """The current incidents table keyed by (id, offense_code), written out.

    Each export file replaces the rows of its keys; later files win. All
    files of the data folder are merged in one aggregation, which equals
    merging them one by one because the latest row always wins. ``current``
    is what :func:`merge_exports` returned for an earlier table to go on from.
    """
    merged = merge_exports(incident_lines(spark, data_dir), current)
    return dedup.read_merged(spark, merged).select(*MERGED_COLUMNS)


RECORD_COLUMNS = [c for c in MERGED_COLUMNS if c not in ("line_id", "received_at")]
DIFFERENCE_SINCE = datetime.datetime(2018, 1, 1)


def incident_table_difference(spark: SparkSession, data_dir: str,
                              since: datetime.datetime = DIFFERENCE_SINCE) -> DataFrame:
    """What the exports received from ``since`` on changed in the current incidents table.

    One row per record of the older table that the newer one lacks
    ('removed') and the other way round ('added'); a corrected record gives
    one of each.
    """
    updates = typed(spark, data_dir, extra_columns=["received_at", "file_name", "line_no"]).drop("line_id")
    earlier = F.coalesce(F.col("received_at") < F.lit(since), F.lit(False))
    old = dedup.merge_upsert(None, updates.where(earlier))
    # Both inputs lie by the records' keys already, so the second merge moves no rows.
    new = dedup.merge_upsert(old, dedup.merge_upsert(None, updates.where(~earlier)))
    return table_difference(old.select(*RECORD_COLUMNS), new.select(*RECORD_COLUMNS),
                            sides=("removed", "added"), keys=("id", "offense_code"))


def incident_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each incident record with its period of validity, written as a table."""
    updates = typed(spark, data_dir, extra_columns=["received_at", "file_name", "line_no"])
    history = dedup.record_versions(updates, RECORD_COLUMNS).select(
        "id", "offense_code", "version", "valid_from", "valid_to", "line_id", *RECORD_COLUMNS[2:])
    return spark.read.parquet(write_parquet(history, new_run_folder(spark, "incident_history")))


def incident_location_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates for incident lines without any, from the same incident or its street."""
    return locations.repair_locations(lines_src.classify_lines(incident_lines(spark, data_dir)))


def offense_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offense groups that occur together in one incident, and how much more often than by chance."""
    return offenses.offense_pairs(typed(spark, data_dir))


def offense_outbreaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and when each offense group was most unusually frequent, and whether chance explains it."""
    return outbreaks.offense_outbreaks(dedup_incidents(spark, data_dir))


def near_repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon incidents of one kind recur close to an earlier one, per offense group."""
    needed = typed(spark, data_dir).select("id", "line_id", "offense_code_group", "occurred_on", "latitude", "longitude")
    return repeats.near_repeats(clustering.points(dedup.keep_first(needed, ["id"], ["line_id"])))


# ---------------------------------------------------------------- tokens


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of comma-separated tokens over all raw lines."""
    return tokens.token_counts(incident_lines(spark, data_dir))


def token_frequency_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten token counts in token order."""
    return tokens.first_tokens(token_counts(spark, data_dir))


# ---------------------------------------------------------------- profiles


def count_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.count_by_date(typed(spark, data_dir))


def count_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.count_by_category(typed(spark, data_dir)).withColumn(
        "rank", F.col("rank").cast("int")
    )


def count_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.count_by_month(typed(spark, data_dir))


def count_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.count_by_weekday(typed(spark, data_dir))


def count_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.count_by_hour(typed(spark, data_dir))


def count_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.count_by_week(typed(spark, data_dir))


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.density_grid(typed(spark, data_dir))


def heat_map_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smooth location heat map at seven zoom levels, ready to be drawn as map tiles."""
    return profiles.heat_map_pyramid(typed(spark, data_dir))


def year_to_date_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per district, offense group and month, this year so far against last year."""
    return profiles.year_to_date(dedup_incidents(spark, data_dir))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map cells where incidents concentrate significantly, joined into regions."""
    return hotspots.hotspot_regions(density_grid(spark, data_dir))


def density_grid_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.density_grid_by_category(typed(spark, data_dir))


def weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.weekday_hour_matrix(typed(spark, data_dir))


def category_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.category_month_trend(typed(spark, data_dir))


def district_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.district_daily_counts(typed(spark, data_dir))


def approx_distinct_incidents_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.approx_distinct_incidents_by_month(typed(spark, data_dir))


def approx_daily_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.approx_daily_count_quantiles(district_daily_counts(spark, data_dir))


# ---------------------------------------------------------------- search

# The search behind the search page's default example.
DEFAULT_REQUEST = search.SearchRequest(ty="Vandalsm", street="", year=2017, month=0, day=0)
# Phrase of the category scoring report.
DEFAULT_PHRASE = "Larcny Theft"
# Lines the quick preview search looks at, header lines included.
PREVIEW_LINES = 30


def extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir, EXTRACT_LINES)


def extract_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract's rows, header lines skipped."""
    return extract_rows(extract_lines(spark, data_dir))


def textrank_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of the extract's categories and streets, ranked by TextRank."""
    return textrank.rank_words(textrank.word_links(extract_scan(spark, data_dir)))


def fuzzy_score(spark: SparkSession, data_dir: str, phrase: str = DEFAULT_PHRASE) -> DataFrame:
    """Every extract row's category score against ``phrase``."""
    return search.fuzzy_scores(extract_scan(spark, data_dir), phrase)


def incident_search(spark: SparkSession, data_dir: str,
                    request: search.SearchRequest = DEFAULT_REQUEST) -> DataFrame:
    """The ten best extract rows for one request."""
    return search.search(extract_scan(spark, data_dir), request)


def fuzzy_search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best extract rows for every stored request."""
    return search.search_batch(extract_scan(spark, data_dir), read_table(spark, data_dir, SEARCH_REQUESTS))


def search_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word probably meant for every misspelt word of the stored search requests."""
    return suggestions.suggest(read_table(spark, data_dir, SEARCH_REQUESTS), extract_scan(spark, data_dir),
                               {"ty": "offense_code_group", "street": "street"})


def preview_search(spark: SparkSession, data_dir: str,
                   request: search.SearchRequest = DEFAULT_REQUEST) -> DataFrame:
    """The quick search that only looks at the first lines of the extract."""
    head = extract_lines(spark, data_dir).orderBy("line_id").limit(PREVIEW_LINES)
    found = search.search(extract_rows(head), request)
    return found.select("rank", "row_id", "offense_code_group", "street", "score")


def date_filtered_extract(spark: SparkSession, data_dir: str, year: int = 2016,
                          month: int = 7, day: int = 0) -> DataFrame:
    """Extract rows on the given date parts (0 means any)."""
    rows = search.date_filtered(extract_scan(spark, data_dir), year, month, day)
    return rows.select("row_id", "occurred_on_date")


# ---------------------------------------------------------------- concepts


def word_vector_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vector per word of the word-vector file."""
    return word_vectors(read_table(spark, data_dir, WORD_VECTORS))


def concept_vocabulary(spark: SparkSession, data_dir: str, anchor: str = concepts.DEFAULT_ANCHOR) -> DataFrame:
    """Vectors of the words the extract's category texts use, plus the anchor."""
    return concepts.concept_vocabulary(
        word_vector_scan(spark, data_dir), extract_lines(spark, data_dir), anchor
    )


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of vocabulary words and of vectors read."""
    vocab = concept_vocabulary(spark, data_dir).select(F.lit(1).alias("w"), F.lit(0).alias("v"))
    vectors = word_vector_scan(spark, data_dir).select(F.lit(0).alias("w"), F.lit(1).alias("v"))
    return vocab.unionByName(vectors).agg(
        F.coalesce(F.sum("w"), F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce(F.sum("v"), F.lit(0)).cast("bigint").alias("n_vectors"),
    )


def word_anchor_distance(spark: SparkSession, data_dir: str, anchor: str = concepts.DEFAULT_ANCHOR) -> DataFrame:
    """Distance of each vocabulary word to the anchor."""
    return concepts.word_anchor_distance(concept_vocabulary(spark, data_dir, anchor), anchor)


def extract_concept_distance(spark: SparkSession, data_dir: str,
                             anchor: str = concepts.DEFAULT_ANCHOR) -> DataFrame:
    """Each extract line's smallest distance to the anchor concept."""
    scored = concepts.line_concept_distance(
        extract_lines(spark, data_dir), word_anchor_distance(spark, data_dir, anchor)
    )
    return scored.select("line_id", "min_distance")


def concept_filter_lines(spark: SparkSession, data_dir: str,
                         threshold: float = concepts.DEFAULT_THRESHOLD,
                         anchor: str = concepts.DEFAULT_ANCHOR) -> DataFrame:
    return concepts.concept_filter(
        extract_lines(spark, data_dir), word_anchor_distance(spark, data_dir, anchor), threshold
    )


def concept_filter_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lines near the concept, written unchanged as text in line order.

    Returns the kept lines with their ids; the text folder holds the same
    lines in ``line_id`` order.
    """
    kept = concept_filter_lines(spark, data_dir)
    write_text_lines(kept, "line", new_run_folder(spark, "concept_filter"), ["line_id"])
    return kept


def concept_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extract line with each of the default concepts its category text lies near."""
    return concepts.concept_tags(extract_lines(spark, data_dir), word_vector_scan(spark, data_dir))


def concept_search(spark: SparkSession, data_dir: str,
                   request: search.SearchRequest = DEFAULT_REQUEST) -> DataFrame:
    """The default search run over the concept filter's lines only."""
    found = search.search(extract_rows(concept_filter_lines(spark, data_dir)), request)
    return found.select("rank", "row_id", "offense_code_group", "occurred_on_date", "street", "score")


# ---------------------------------------------------------------- clustering

# Seed set of the location clustering job.
DEFAULT_SEED_SET = 1


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.points(typed(spark, data_dir))


def _seeds(spark: SparkSession, data_dir: str, seed_set: int = DEFAULT_SEED_SET):
    return clustering.seed_centroids(read_table(spark, data_dir, CLUSTER_SEEDS), seed_set)


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid location labelled with its nearest seed."""
    assigned = clustering.assign(_points(spark, data_dir), _seeds(spark, data_dir))
    return assigned.select("line_id", F.col("cluster_id").cast("int"), "dist2")


def kmeans_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One k-means round from the seeds."""
    return clustering.one_step(_points(spark, data_dir), _seeds(spark, data_dir))


def _fit_location_clusters(spark: SparkSession, data_dir: str, points: DataFrame | None = None):
    points = _points(spark, data_dir) if points is None else points
    return clustering.fit(points, {DEFAULT_SEED_SET: _seeds(spark, data_dir)})


def _in_final_clusters(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Every point's final location cluster and one more column; the raw lines are parsed once."""
    points = _points(spark, data_dir).select("x", "y", column)
    points = spark.read.parquet(write_parquet(points, new_run_folder(spark, "incident_points")))
    final = clustering.centroids_of(_fit_location_clusters(spark, data_dir, points), DEFAULT_SEED_SET)
    return clustering.assign(spread(points), final).withColumn("cluster_id", F.col("cluster_id").cast("int"))


def location_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means from the ten seeds until stable, with sizes and squared error."""
    fitted = clustering.results_frame(spark, _fit_location_clusters(spark, data_dir))
    return fitted.select("cluster_id", "latitude", "longitude", "size", "sse", "rounds")


def self_seeded_clustering(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """K-means from ``k`` starting points chosen from the data."""
    points = spark.read.parquet(write_parquet(_points(spark, data_dir).select("x", "y"), new_run_folder(spark, "incident_points")))
    seeds = clustering.chosen_seeds(spread(points), k)
    fitted = clustering.results_frame(spark, clustering.fit(points, {0: seeds}) if seeds else [])
    chosen = spark.createDataFrame(seeds, "cluster_id int, seed_latitude double, seed_longitude double")
    return chosen.join(fitted, "cluster_id").select(*chosen.columns, "latitude", "longitude", "size", "sse", "rounds")


def kmeans_cluster_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared distance per final cluster, and whether it is below 0.001."""
    fitted = location_clustering(spark, data_dir)
    mse = F.when(F.col("size") > 0, F.col("sse") / F.col("size"))
    return fitted.select("cluster_id", "size", mse.alias("mse"), (mse < F.lit(0.001)).alias("ok"))


def kmeans_multi_seed_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means for every seed set at once over the same points."""
    seeds = read_table(spark, data_dir, CLUSTER_SEEDS)
    models = {s: clustering.seed_centroids(seeds, s) for s in clustering.seed_sets(seeds)}
    return clustering.results_frame(spark, clustering.fit(_points(spark, data_dir), models))


def cluster_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per final location cluster and month, with the cluster's share of that month."""
    counts = _in_final_clusters(spark, data_dir, "occurred_on").groupBy(
        "cluster_id", F.trunc("occurred_on", "month").alias("month_start"),
    ).agg(F.count(F.lit(1)).alias("n"))
    month_total = F.sum("n").over(Window.partitionBy("month_start"))
    return counts.withColumn("share_of_month", F.col("n") / month_total)


def cluster_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offense groups per final location cluster, with their share."""
    counts = _in_final_clusters(spark, data_dir, "offense_code_group").groupBy("cluster_id", "offense_code_group").agg(
        F.count(F.lit(1)).alias("n")
    )
    size = F.sum("n").over(Window.partitionBy("cluster_id"))
    return counts.withColumn("share", F.col("n") / size)


# ---------------------------------------------------------------- series and forecasts

# Season lengths: a week of days, a year of days, a year of weeks.
WEEK_DAYS = 7
YEAR_DAYS = 365
YEAR_WEEKS = 52
# Forecast horizons of the district and backtest jobs, in days.
DISTRICT_HORIZON = 28
BACKTEST_ORIGINS = 12


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """All incidents per day from the first to the last date, zeros filled."""
    counts = typed(spark, data_dir).groupBy("occurred_on").agg(F.count(F.lit(1)).alias("n"))
    return smoothing.fill_daily(counts)


def weighted_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (0.25, 0.5, 0.25) kernel slid over the daily series."""
    return smoothing.weighted_moving_average(daily_series(spark, data_dir))


def centered_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred 7-day and 30-day moving averages of the daily series."""
    series = daily_series(spark, data_dir)
    return series.select(
        "occurred_on", "y",
        smoothing.centred_moving_average(7).alias("cma_7"),
        smoothing.centred_moving_average(30).alias("cma_30"),
    )


def _district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.district_daily_counts(typed(spark, data_dir))


def hw_initial_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start level, trend and weekly season of every district series."""
    return forecasting.per_series(
        _district_counts(spark, data_dir), ["district"], forecasting.INITIAL_STATE_SCHEMA,
        forecasting.initial_state_task(WEEK_DAYS),
    )


def hw_components_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive weekly Holt-Winters components per district at the start parameters."""
    return forecasting.per_series(
        _district_counts(spark, data_dir), ["district"], forecasting.COMPONENTS_SCHEMA,
        forecasting.components_task(WEEK_DAYS),
    )


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a district's count departs strongly from the additive weekly model."""
    return forecasting.unusual_days(hw_components_additive(spark, data_dir))


def hw_components_multiplicative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiplicative components per district over observed days only."""
    return forecasting.per_series(
        _district_counts(spark, data_dir), ["district"], forecasting.COMPONENTS_SCHEMA,
        forecasting.components_task(WEEK_DAYS, model=hw.MULTIPLICATIVE), fill=False,
    )


def hw_sse(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step squared error per district at the start parameters."""
    return forecasting.per_series(
        _district_counts(spark, data_dir), ["district"], forecasting.SSE_SCHEMA,
        forecasting.sse_task(WEEK_DAYS),
    )


def hw_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted additive weekly parameters per district."""
    return forecasting.per_series(
        _district_counts(spark, data_dir), ["district"], forecasting.FIT_SCHEMA,
        forecasting.fit_task(WEEK_DAYS),
    )


def hw_fit_multiplicative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted multiplicative weekly parameters per district, observed days only."""
    return forecasting.per_series(
        _district_counts(spark, data_dir), ["district"], forecasting.FIT_SCHEMA,
        forecasting.fit_task(WEEK_DAYS, hw.MULTIPLICATIVE), fill=False,
    )


def hw_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """28-day forecasts per district at the start parameters."""
    return forecasting.per_series(
        _district_counts(spark, data_dir), ["district"], forecasting.FORECAST_SCHEMA,
        forecasting.forecast_task(WEEK_DAYS, DISTRICT_HORIZON),
    )


def district_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and forecast every district 28 days ahead in one job."""
    fitted = forecasting.per_series(
        _district_counts(spark, data_dir), ["district"], forecasting.FIT_FORECAST_SCHEMA,
        forecasting.fit_forecast_task(WEEK_DAYS, DISTRICT_HORIZON),
    )
    return fitted.select("district", "h", "forecast_on", "forecast", "alpha", "beta", "gamma")


def forecast_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The district forecasts with the range that nine in ten earlier misses would give."""
    return forecasting.per_series(
        _district_counts(spark, data_dir), ["district"], forecasting.RANGE_SCHEMA,
        forecasting.forecast_range_task(WEEK_DAYS, DISTRICT_HORIZON),
    )


def level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each district's daily count moved to a lasting new level, seasons aside."""
    return forecasting.per_series(
        _district_counts(spark, data_dir), ["district"], forecasting.LEVEL_SCHEMA, forecasting.level_changes_task())


def season_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the seasons in the daily counts are, for the whole city and per district."""
    districts = cut(_district_counts(spark, data_dir)).select(F.lit("district").alias("scope"), "district", "occurred_on", "n")
    city = districts.groupBy("occurred_on").agg(F.sum("n").alias("n")).select(
        F.lit("city").alias("scope"), F.lit(None).cast("string").alias("district"), "occurred_on", "n")
    return forecasting.per_series(
        districts.unionByName(city), ["scope", "district"], forecasting.SEASON_SCHEMA, forecasting.season_lengths_task())


def daily_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly-season additive forecast of all daily counts, 365 days ahead.

    Forecasts are truncated toward zero to whole incidents and the table is
    written before it is returned.
    """
    counts = typed(spark, data_dir).groupBy("occurred_on").agg(F.count(F.lit(1)).alias("n"))
    fitted = forecasting.per_series(
        counts, [], forecasting.FIT_FORECAST_SCHEMA,
        forecasting.fit_forecast_task(YEAR_DAYS, YEAR_DAYS),
    )
    table = fitted.where(F.col("status") == F.lit("ok")).select(
        "h", "forecast_on", F.col("forecast").cast("int").alias("n"), "alpha", "beta", "gamma", "sse"
    )
    folder = write_parquet(table, new_run_folder(spark, "daily_count_forecast"))
    return spark.read.parquet(folder)


def category_weekly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly counts per offense group forecast a year ahead."""
    counts = typed(spark, data_dir).groupBy(
        "offense_code_group", week_start(F.col("occurred_on")).alias("week_start")
    ).agg(F.count(F.lit(1)).alias("n"))
    fitted = forecasting.per_series(
        counts, ["offense_code_group"], forecasting.FIT_FORECAST_SCHEMA,
        forecasting.fit_forecast_task(YEAR_WEEKS, YEAR_WEEKS, step_days=7, short_row=True),
        date="week_start", step_days=7,
    )
    return fitted.select("offense_code_group", "h", "forecast_on", "forecast", "status")


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling-origin backtest of the weekly-season forecast per district.

    At each of the last twelve 28-day cut-offs the parameters are refitted
    on the days before it and the next 28 days are forecast and compared
    with the counts that followed.
    """
    return forecasting.per_series(
        _district_counts(spark, data_dir), ["district"], forecasting.BACKTEST_SCHEMA,
        forecasting.backtest_task(WEEK_DAYS, DISTRICT_HORIZON, BACKTEST_ORIGINS),
    )


# ---------------------------------------------------------------- exports

PROFILES = (
    "count_by_date", "count_by_week", "count_by_month", "count_by_weekday",
    "count_by_hour", "count_by_category",
)


def profile_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the chart profiles as JSON folders and report their row counts.

    The typed incidents are parsed once and written as a table that the six
    profiles read. Each run writes into a new folder, one sub-folder per
    profile; the row counts are read back from the written files.
    """
    incidents = spread(incident_ingest(spark, data_dir))
    builders = {
        "count_by_date": profiles.count_by_date,
        "count_by_week": profiles.count_by_week,
        "count_by_month": profiles.count_by_month,
        "count_by_weekday": profiles.count_by_weekday,
        "count_by_hour": profiles.count_by_hour,
        "count_by_category": lambda df: profiles.count_by_category(df).withColumn("rank", F.col("rank").cast("int")),
    }
    root = new_run_folder(spark, "profiles")
    written = {}
    for name in PROFILES:
        folder = write_json(builders[name](incidents), f"{root}/{name}")
        written[name] = spark.read.json(folder).count()
    return spark.createDataFrame(
        [(name, int(n)) for name, n in written.items()], "profile string, n_rows bigint"
    )
