"""Catalogue jobs: listings, filters, name clean-up, show matching and show upserts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import collapse_ws, contains_literal, lower_key, strip_accents, strip_ws, upper_key
from ..operators import ledger as L
from ..operators import matching as M
from ..operators.titles import distinct_titles, split_titles
from ..session import shared_root, store_root
from ..sinks.store import VersionedTable
from ..sources.tables import SCHEMAS, Tables
from .stored import DEFAULT_AS_OF

DEFAULT_VENDOR = "boleteria_sur"
DEFAULT_AS_OF_TS = dt.datetime(2025, 12, 1, 12, 0, 0)

# Known cities per country, in the order they are tried against a venue name.
COUNTRY_CITIES = {
    "UY": ["Montevideo", "Punta del Este", "Salto"],
    "AR": ["Buenos Aires", "Córdoba", "Rosario", "Mendoza"],
    "PE": ["Lima", "Arequipa", "Cusco"],
    "CO": ["Bogotá", "Medellín", "Cali"],
    "CL": ["Santiago", "Valparaíso", "Concepción"],
    "PY": ["Asunción", "Encarnación"],
    "MX": ["Ciudad de México", "Guadalajara", "Monterrey"],
}


def performance_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Performances by venue and artist, by venue, and overall (ROLLUP)."""
    shows = Tables(spark, base).shows.select(upper_key("venue").alias("venue"),
                                             upper_key("artist").alias("artist"))
    level = F.when(F.grouping_id() == 0, 2).when(F.grouping_id() == 1, 1).otherwise(0)
    return (shows.rollup("venue", "artist")
            .agg(F.count(F.lit(1)).alias("performances"), level.alias("level"))
            .select("venue", "artist", F.col("level").cast("int"), "performances"))


def artist_reach_approx(spark: SparkSession, base: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct artists and venues per vendor and month of show
    (HyperLogLog++ sketches merged across tasks); the show count is exact."""
    shows = Tables(spark, base).shows
    return (shows.groupBy("vendor", F.trunc(F.to_date("show_ts"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("shows"),
                 F.approx_count_distinct(upper_key("artist"), rsd).alias("artists"),
                 F.approx_count_distinct(upper_key("venue"), rsd).alias("venues")))


def upcoming_shows(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF,
                   inclusive: bool = True, keep_unknown: bool = False) -> DataFrame:
    """Shows on or after ``as_of`` (strictly after when not inclusive); shows without a
    date only with keep_unknown."""
    shows = Tables(spark, base).shows
    day = F.to_date("show_ts")
    ahead = (day >= F.lit(as_of)) if inclusive else (day > F.lit(as_of))
    keep = F.coalesce(ahead, F.lit(False))
    if keep_unknown:
        keep = keep | F.col("show_ts").isNull()
    return shows.where(keep).select("show_id", "vendor", "show_ts")


def trackable_shows(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF_TS,
                    past: int = 30, ahead: int = 60) -> DataFrame:
    """Shows with an artist and a date, from ``ahead`` days ahead to ``past`` days past."""
    shows = Tables(spark, base).shows
    micros = F.expr(f"timestampdiff(MICROSECOND, show_ts, TIMESTAMP_NTZ'{as_of.isoformat(sep=' ')}')")
    days_since = F.floor(micros / F.lit(86400 * 1000000)).cast("bigint")
    return (shows.where((F.length(strip_ws("artist")) > 0) & F.col("show_ts").isNotNull())
            .select("show_id", days_since.alias("days_since"))
            .where(F.col("days_since").between(-ahead, past)))


def global_sequence(df: DataFrame, order: list[str], name: str = "seq") -> DataFrame:
    """Number rows from 1 in ``order`` without moving them into one partition.

    Rows are range-partitioned and sorted on ``order``; each partition numbers its own
    rows, and the (small) per-partition counts give each partition's offset. Both read one
    checkpoint, as partitioning the rows twice could deal them differently.
    """
    shared_root(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(
        "_n", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_c").over(Window.partitionBy(F.lit(0)).orderBy("_pid")
                                          .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_n")).cast("int"))
            .drop("_pid", "_n", "_off"))


def vendor_active_shows(spark: SparkSession, base: str, vendor: str = DEFAULT_VENDOR,
                        as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One vendor's active shows on or after ``as_of``, numbered in show-date order."""
    shows = Tables(spark, base).shows
    rows = shows.where((F.col("vendor") == vendor) & M.is_active(F.col("status"))
                       & (F.to_date("show_ts") >= F.lit(as_of)))
    return global_sequence(rows.select("show_id", "artist", "venue", "show_ts"),
                           ["show_ts", "show_id"]).select("seq", "show_id", "artist", "venue", "show_ts")


def _fold(c):
    return F.lower(strip_accents(c))


def derive_city(shows: DataFrame, cities: dict[str, list[str]] | None = None) -> DataFrame:
    """Fill missing cities: a known city of the country named in the venue, else the
    venue's suffix after its last comma or ' - ' (3+ characters, not numeric)."""
    cities = cities or COUNTRY_CITIES
    pairs = []
    for country, names in sorted(cities.items()):
        pairs += [F.lit(country), F.array(*[F.lit(n) for n in names])]
    lists = F.create_map(*pairs)
    venue = _fold(F.coalesce("venue", F.lit("")))
    candidates = F.coalesce(F.try_element_at(lists, F.col("country")), F.array().cast("array<string>"))
    keyword = F.get(F.filter(candidates, lambda c: contains_literal(venue, _fold(c))), 0)
    suffix = strip_ws(F.regexp_extract(F.col("venue"), r"^.*(?:,| - )(.*)$", 1))
    suffix_ok = (F.length(suffix) >= 3) & ~suffix.rlike(r"^[\d\s.,-]+$")
    kept = strip_ws("city")
    city = (F.when(F.col("city").isNotNull(), kept).when(keyword.isNotNull(), keyword)
            .when(suffix_ok, suffix))
    source = (F.when(F.col("city").isNotNull(), "kept").when(keyword.isNotNull(), "keyword")
              .when(suffix_ok, "suffix").otherwise("none"))
    return shows.withColumn("city", city).withColumn("city_source", source)


def city_derivation(spark: SparkSession, base: str) -> DataFrame:
    """Each show's city, derived from its venue where the catalogue lacks one."""
    return derive_city(Tables(spark, base).shows).select(
        "show_id", "city", F.col("city_source").alias("source"))


def artist_canonicalization(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct catalogue artist mapped to its tracked-artist dictionary form."""
    t = Tables(spark, base)
    return M.canonicalize(t.shows.select("artist"), t.artists)


def tracked_artist_filter(spark: SparkSession, base: str, mode: str = "contains") -> DataFrame:
    """Catalogue shows whose artist is tracked (containment either way, or exact)."""
    t = Tables(spark, base)
    return M.keep_listed(t.shows.select("show_id", "artist"), t.artists, "artist", mode)


def observed_titles(snapshots: DataFrame, split: bool = True) -> DataFrame:
    """Distinct snapshot (vendor, title) pairs, split by the vendor's title rule unless
    ``split`` is False, written as a checkpoint in the shared folder.

    A match reads its observations in several branches (distinct names, needle
    lengths, candidate pairs, the join back). The distinct titles are few next to the
    snapshots, so they are computed once: the snapshots are scanned once and the title
    rules run once per distinct title instead of being pushed below the distinct onto
    every snapshot row."""
    shared_root(snapshots.sparkSession)
    pairs = snapshots.select("vendor", "title").distinct()
    return (split_titles(pairs) if split else pairs).checkpoint()


def excluded_title_filter(spark: SparkSession, base: str) -> DataFrame:
    """Distinct snapshot titles that contain no excluded phrase."""
    t = Tables(spark, base)
    return M.drop_listed(observed_titles(t.snapshots, split=False), t.exclusions)


def title_splitting(spark: SparkSession, base: str) -> DataFrame:
    """Distinct snapshot titles split into artist, venue, city and show date."""
    return distinct_titles(Tables(spark, base).snapshots).select(
        "vendor", "title", "artist", "venue", "city", "show_date")


def show_matching_exact(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return M.match_exact(distinct_titles(t.snapshots), t.shows).select("vendor", "title", "show_id")


def similar_show_candidates(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """For each observed title without an exact match, the newest shows that it may mean."""
    t = Tables(spark, base)
    open_titles = M.match_exact(observed_titles(t.snapshots), t.shows).where("show_id is null").drop("show_id")
    return M.similar_shows(open_titles, t.shows, k).select("vendor", "title", "rank", "show_id", "whole_name")


def show_matching_containing(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return M.match_containing(observed_titles(t.snapshots), t.shows).select(
        "vendor", "title", "show_id", "candidates")


def show_matching_tiered(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return M.match_tiered(observed_titles(t.snapshots), t.shows).select(
        "vendor", "title", "show_id", F.col("tier").cast("int"))


def show_matching_unambiguous(spark: SparkSession, base: str,
                              as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return M.match_unambiguous(observed_titles(t.snapshots), t.shows, as_of).select(
        "vendor", "title", "show_id", "outcome")


def new_show_id(vendor, artist_key, show_date):
    """Deterministic id of a show created from an observation's natural key."""
    key = F.concat_ws("|", vendor, artist_key, F.date_format(show_date, "yyyy-MM-dd"))
    return F.concat(F.lit("new-"), F.substring(F.sha2(key, 256), 1, 20))


def catalogue_store(spark: SparkSession, base: str, job: str, store: str | None) -> VersionedTable:
    return VersionedTable(spark, f"{store or store_root(spark, base, job)}/shows")


def show_upsert(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Create catalogue rows for observed titles matching no show, once per natural key
    (vendor, upper-cased artist, show date), with ids derived from the key.

    The written catalogue is the input catalogue plus the created rows, so a rerun over
    the same input writes the same rows and creates nothing new.
    """
    t = Tables(spark, base)
    obs = (observed_titles(t.snapshots)
           .where(F.col("artist").isNotNull() & F.col("show_date").isNotNull())
           .select("vendor", upper_key("artist").alias("artist_key"), "show_date",
                   "artist", "venue", "city"))
    keys = obs.groupBy("vendor", "artist_key", "show_date").agg(
        F.min_by(F.struct("artist", "venue", "city"), F.struct("artist", "venue", "city")).alias("o"))
    matched = M.match_exact(keys.withColumn("artist", F.col("artist_key"))
                            .withColumnRenamed("artist_key", "key"), t.shows)
    out = matched.select(
        "vendor", F.col("key").alias("artist_key"), "show_date",
        F.coalesce("show_id", new_show_id(F.col("vendor"), F.col("key"), F.col("show_date")))
        .alias("show_id"),
        F.col("show_id").isNull().alias("created"), "o")
    created = out.where("created").select(
        "show_id", "vendor", F.lit(None).cast("string").alias("event_code"),
        F.col("o.artist").alias("artist"), F.col("o.venue").alias("venue"),
        F.col("show_date").cast("timestamp_ntz").alias("show_ts"), F.col("o.city").alias("city"),
        F.lit(None).cast("string").alias("country"), F.lit("activo").alias("status"),
        F.lit(None).cast("bigint").alias("capacity"),
        F.current_timestamp().alias("created_at"), F.current_timestamp().alias("updated_at"))
    catalogue_store(spark, base, "show_upsert", store).overwrite(t.shows.unionByName(created))
    return out.select("vendor", "artist_key", "show_date", "show_id", "created")


def catalog_upsert_job(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Upsert the shows named by snapshots into the catalogue: unknown show_ids are
    created once with the capacity of their latest snapshot, and a known show's capacity
    is refreshed only from a positive observed value."""
    t = Tables(spark, base)
    latest = L.latest_snapshot_per_show(t.snapshots).select(
        "show_id", F.col("vendor").alias("obs_vendor"), F.col("capacity").alias("obs_capacity"))
    joined = t.shows.join(latest, "show_id", "full_outer")
    created = F.col("created_at").isNull() & F.col("vendor").isNull()
    new_cap = (F.when(created, F.col("obs_capacity"))
               .when(F.col("obs_capacity") > 0, F.col("obs_capacity")).otherwise(F.col("capacity")))
    rows = joined.select(
        "show_id", F.coalesce("vendor", "obs_vendor").alias("vendor"), "event_code", "artist",
        "venue", "show_ts", "city", "country", "status", new_cap.cast("bigint").alias("capacity"),
        F.coalesce("created_at", F.current_timestamp()).alias("created_at"),
        F.coalesce("updated_at", F.current_timestamp()).alias("updated_at"),
        created.alias("created"))
    table = catalogue_store(spark, base, "catalog_upsert", store)
    table.overwrite(rows)
    return table.read().select("show_id", "vendor", "capacity", "created")


def duplicate_links(shows: DataFrame) -> DataFrame:
    """Edges (a, b) whose connected components are the groups of catalogue rows that
    look like one performance: same vendor and show date, and equal artists, or one
    artist inside the other with equal venues (case and surrounding white space
    ignored).

    Rows with an equal artist are linked to the smallest id of their group (a star,
    not every pair). Containment is tested between distinct (vendor, date, venue,
    artist) names by ``contained_pairs`` and links those names' smallest ids, which
    the stars connect to every row carrying the name."""
    cat = M.catalogue_keys(shows).where(F.col("show_date").isNotNull())
    group = ["vendor", "show_date", "artist_lc"]
    heads = cat.where(F.col("artist_lc").isNotNull()).groupBy(*group).agg(F.min("show_id").alias("head"))
    stars = (cat.join(heads, group).where(F.col("show_id") != F.col("head"))
             .select(F.col("head").alias("a"), F.col("show_id").alias("b")))
    place = ["vendor", "show_date", "venue_lc"]
    names = (cat.where(F.col("artist_lc").isNotNull() & F.col("venue_lc").isNotNull())
             .groupBy(*place, "artist_lc").agg(F.min("show_id").alias("head")))
    inside = M.contained_pairs(names.select(*place, F.col("artist_lc").alias("hay")),
                               names.select(*place, F.col("artist_lc").alias("needle")), place) \
        .where(F.col("hay") != F.col("needle"))
    outer = names.select(*place, F.col("artist_lc").alias("hay"), F.col("head").alias("a"))
    inner = names.select(*place, F.col("artist_lc").alias("needle"), F.col("head").alias("b"))
    contained = inside.join(outer, place + ["hay"]).join(inner, place + ["needle"]).select("a", "b")
    return stars.unionByName(contained)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's connected component, by repeated min-label
    propagation over the edges until no label changes (labels only decrease, so the
    loop ends after at most as many rounds as the longest shortest path).

    Each round is a join and an aggregation keyed by node; lineage is cut every round
    with a reliable checkpoint in the session's checkpoint folder.
    """
    shared_root(nodes.sparkSession)
    und = edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"))).checkpoint()
    labels = nodes.select(F.col("id"), F.col("id").alias("label")).checkpoint()
    while True:
        offered = und.join(labels.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), F.col("label").alias("offer"))
        best = offered.groupBy("id").agg(F.min("offer").alias("offer"))
        new = (labels.join(best, "id", "left")
               .select("id", F.least("label", F.coalesce("offer", "label")).alias("label"))
               .checkpoint())
        changed = new.join(labels.withColumnRenamed("label", "old"), "id").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels


def show_duplicate_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Clusters of catalogue rows created more than once for one performance."""
    shows = Tables(spark, base).shows
    labels = connected_components(shows.select(F.col("show_id").alias("id")),
                                  duplicate_links(shows))
    members = labels.select(F.col("id").alias("show_id"), F.col("label").alias("cluster_id"))
    # Sizes by a partial aggregate joined back, not a window: a large cluster is never
    # gathered into one task.
    sizes = members.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return members.join(sizes, "cluster_id").select("show_id", "cluster_id", "size")
