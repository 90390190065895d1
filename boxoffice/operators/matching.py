"""Matching observations to catalogue shows and names to dictionaries.

Equality tiers are equi-joins. Containment tiers are equi-joins too: each name is cut
into its substrings of exactly the lengths the other side's names have, and those
substrings are joined to the names (``contained_pairs``). Every joined row is a real
occurrence, so the work grows with name lengths and true matches, never with the
number of name pairs in a vendor, date or dictionary. Names are compared distinct,
then the matching name pairs are equi-joined back to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import collapse_ws, contains_literal, lower_key, strip_ws, upper_key


def contained_pairs(haystacks: DataFrame, needles: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct (keys..., hay, needle) where the non-empty ``needle`` occurs in ``hay``.

    ``haystacks`` has columns ``keys`` and ``hay``, ``needles`` has ``keys`` and
    ``needle``; rows with a null key or an empty text never match. Each distinct
    haystack is cut at every position into substrings of exactly the lengths that
    needles have, and the cuts are equi-joined to the distinct needles on keys and
    text, so a haystack of n characters gives n times that many rows whatever the
    number of needles. The list of distinct needle lengths is read on the driver; it
    has at most as many entries as the longest needle has characters.
    """
    n = needles.select(*keys, "needle").where(F.length("needle") > 0).distinct()
    lengths = sorted(r[0] for r in n.select(F.length("needle")).distinct().collect())
    h = haystacks.select(*keys, "hay").where(F.length("hay") > 0).distinct()
    if not lengths:
        return h.withColumn("needle", F.col("hay")).limit(0)
    # Every start position, then one cut per needle length there; a cut running past
    # the end is shorter, and if it equals a needle that needle does occur there.
    starts = h.select(*keys, "hay", F.explode(F.sequence(F.lit(1), F.length("hay"))).alias("_start"))
    cuts = starts.select(*keys, "hay", F.explode(F.array_distinct(F.array(
        *[F.substr(F.col("hay"), F.col("_start"), F.lit(k)) for k in lengths]))).alias("needle"))
    return cuts.join(n, keys + ["needle"]).select(*keys, "hay", "needle").distinct()


def catalogue_keys(shows: DataFrame) -> DataFrame:
    """Catalogue rows with comparison keys: upper and lower artist/venue and show date."""
    return shows.select(
        "show_id", "vendor", "artist", "venue", "show_ts", "created_at", "status", "capacity",
        upper_key("artist").alias("artist_key"), lower_key("artist").alias("artist_lc"),
        lower_key("venue").alias("venue_lc"), F.to_date("show_ts").alias("show_date"))


def match_exact(obs: DataFrame, shows: DataFrame) -> DataFrame:
    """Equi-match on vendor, upper-cased artist and show date; the newest created_at
    wins, then the smallest show_id. Adds show_id (null when unmatched)."""
    cat = catalogue_keys(shows).where(F.col("show_date").isNotNull())
    best = (cat.groupBy("vendor", "artist_key", "show_date")
            .agg(F.min_by("show_id", F.struct(-F.unix_micros("created_at"), F.col("show_id")))
                 .alias("show_id")))
    o = obs.withColumn("artist_key", upper_key("artist"))
    return o.join(best, ["vendor", "artist_key", "show_date"], "left").drop("artist_key")


def match_containing(obs: DataFrame, shows: DataFrame) -> DataFrame:
    """Catalogue shows of the same vendor and date whose lower-cased artist contains
    the observed one; the latest show_ts wins, then the smallest show_id."""
    cat = catalogue_keys(shows).where(F.col("show_date").isNotNull())
    o = obs.withColumn("obs_name", lower_key("artist"))
    keys = ["vendor", "show_date"]
    pairs = contained_pairs(cat.select(*keys, F.col("artist_lc").alias("hay")),
                            o.select(*keys, F.col("obs_name").alias("needle")), keys) \
        .select(*keys, F.col("needle").alias("obs_name"), F.col("hay").alias("cat_name"))
    cands = (pairs.join(cat.withColumnRenamed("artist_lc", "cat_name"), keys + ["cat_name"])
             .groupBy(*keys, "obs_name")
             .agg(F.min_by("show_id", F.struct(-F.unix_micros(F.col("show_ts").cast("timestamp")),
                                               F.col("show_id"))).alias("show_id"),
                  F.count(F.lit(1)).alias("candidates")))
    return (o.join(cands, keys + ["obs_name"], "left")
            .withColumn("candidates", F.coalesce("candidates", F.lit(0)).cast("bigint"))
            .drop("obs_name"))


def similar_shows(obs: DataFrame, shows: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` newest catalogue shows of the vendor whose artist contains the observed artist's
    name or first word: one row per observation and show, with ``rank`` and ``whole_name``.

    A name contains its first word, so the candidates follow from that word alone. They are
    ranked once for each distinct word, and each catalogue name takes part with its ``k`` newest shows.
    """
    newest = [F.col("created_at").desc(), F.col("show_id")]
    names = catalogue_keys(shows).withColumn("_n", F.row_number().over(Window.partitionBy("vendor", "artist_lc").orderBy(*newest))).where(F.col("_n") <= k)
    obs = obs.withColumn("name", lower_key("artist")).withColumn("word", F.regexp_extract("name", r"^(\S+)", 1)).where("word <> ''")
    pairs = contained_pairs(names.select("vendor", F.col("artist_lc").alias("hay")), obs.select("vendor", F.col("word").alias("needle")), ["vendor"])
    found = pairs.select("vendor", F.col("needle").alias("word"), F.col("hay").alias("artist_lc")).join(names, ["vendor", "artist_lc"])
    rank = F.row_number().over(Window.partitionBy("vendor", "word").orderBy(*newest))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k).select("vendor", "word", "rank", "show_id", "artist_lc")
    return obs.join(best, ["vendor", "word"]).withColumn("whole_name", contains_literal(F.col("artist_lc"), F.col("name"))).drop("word", "name", "artist_lc")


def _latest_first(show_ts: Column, show_id: Column) -> Column:
    """Ordering key: latest show_ts first (nulls last), then smallest id."""
    micros = F.unix_micros(show_ts.cast("timestamp"))
    return F.struct(micros.isNull().alias("undated"), (-micros).alias("latest"), show_id.alias("show_id"))


def match_tiered(obs: DataFrame, shows: DataFrame) -> DataFrame:
    """Tier 1: equal artist and venues containing each other; tier 2: equal artist;
    tier 3: either artist contains the other. Same vendor only; the first tier with a
    candidate wins and within it the latest show (nulls last), then smallest id."""
    cat = catalogue_keys(shows)
    o = obs.withColumn("obs_name", lower_key("artist")).withColumn("obs_venue", lower_key("venue"))
    obs_names = o.select("vendor", F.col("obs_name").alias("name"))
    cat_names = cat.select("vendor", F.col("artist_lc").alias("name"))
    obs_inside = contained_pairs(cat_names.withColumnRenamed("name", "hay"),
                                 obs_names.withColumnRenamed("name", "needle"), ["vendor"])
    cat_inside = contained_pairs(obs_names.withColumnRenamed("name", "hay"),
                                 cat_names.withColumnRenamed("name", "needle"), ["vendor"])
    pairs = obs_inside.select("vendor", F.col("needle").alias("obs_name"), F.col("hay").alias("cat_name")) \
        .unionByName(cat_inside.select("vendor", F.col("hay").alias("obs_name"),
                                       F.col("needle").alias("cat_name"))).distinct()
    # A title's match depends on its artist and venue alone, and of the shows of one artist
    # and venue only the best can win, so the join pairs venues, never titles with shows.
    best_show = (cat.withColumnRenamed("artist_lc", "cat_name").groupBy("vendor", "cat_name", "venue_lc")
                 .agg(F.min(_latest_first(F.col("show_ts"), F.col("show_id"))).alias("show")))
    cands = (o.where(F.length("obs_name") > 0).select("vendor", "obs_name", "obs_venue").distinct()
             .join(pairs, ["vendor", "obs_name"]).join(best_show, ["vendor", "cat_name"]))
    same = F.col("obs_name") == F.col("cat_name")
    venue_hit = (contains_literal(F.col("venue_lc"), F.col("obs_venue"))
                 | contains_literal(F.col("obs_venue"), F.col("venue_lc")))
    tier = F.when(same & F.coalesce(venue_hit, F.lit(False)), 1).when(same, 2).otherwise(3)
    best = (cands.groupBy("vendor", "obs_name", F.coalesce("obs_venue", F.lit("")).alias("_venue"))
            .agg(F.min(F.struct(tier.alias("tier"), "show")).alias("m")))
    return (o.withColumn("_venue", F.coalesce("obs_venue", F.lit("")))
            .join(best, ["vendor", "obs_name", "_venue"], "left")
            .select(*obs.columns, F.col("m.show.show_id").alias("show_id"), F.col("m.tier").alias("tier")))


def is_active(status: Column) -> Column:
    return lower_key(status) == "activo"


def _upcoming(obs: DataFrame, shows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add struct ``name``: the earliest show with the same ``keys`` on or after ``_as_of``
    (the smallest show_id at equal times) and the number of such shows.

    Shows and observations are sorted together from the latest day back, so each
    observation reads its answer off the rows before it and no pairs are formed.
    """
    marks = shows.where(F.col("cat_date").isNotNull()).select(
        *keys, F.col("cat_date").alias("_day"), F.struct("show_ts", "show_id").alias("_show")).distinct()
    asked = obs.select(*keys, F.col("_as_of").alias("_day"), F.lit(None).cast(marks.schema["_show"].dataType).alias("_show"))
    before = (Window.partitionBy(*keys).orderBy(F.desc("_day"))
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    found = F.struct(F.min("_show").over(before).alias("show"), F.count("_show").over(before).alias("n"))
    answers = (marks.unionByName(asked.distinct()).withColumn(name, found).where(F.col("_show").isNull())
               .select(*keys, F.col("_day").alias("_as_of"), name))
    return obs.join(answers, [*keys, "_as_of"], "left")


def match_unambiguous(obs: DataFrame, shows: DataFrame, as_of) -> DataFrame:
    """Active future shows of the vendor with the same artist (case and white space
    ignored). Tier 1: same venue; tier 2: same show date (earliest show, then smallest
    id, wins in both); tier 3: the only candidate. outcome: matched, ambiguous or
    unmatched. Several observations of one title are each matched alike.

    ``as_of`` is a date, or the name of a date column of ``obs`` when each observation
    has its own reporting day.
    """
    cat = (catalogue_keys(shows).where(is_active(F.col("status")))
           .select("vendor", F.lower(collapse_ws("artist")).alias("_name"), F.col("venue_lc").alias("_venue"),
                   F.col("show_date").alias("cat_date"), "show_ts", "show_id")
           .where(F.length("_name") > 0))
    o = (obs.withColumn("_name", F.lower(collapse_ws("artist"))).withColumn("_venue", lower_key("venue"))
         .withColumn("_as_of", F.col(as_of) if isinstance(as_of, str) else F.lit(as_of)))
    same_day = (cat.groupBy("vendor", "_name", F.col("cat_date").alias("show_date"))
                .agg(F.min(F.struct("show_ts", "show_id")).alias("_on_day")))
    found = _upcoming(_upcoming(o, cat, ["vendor", "_name"], "_any"), cat, ["vendor", "_name", "_venue"], "_there")
    found = found.join(same_day, ["vendor", "_name", "show_date"], "left")
    show_id = F.coalesce("_there.show.show_id", F.when(F.col("show_date") >= F.col("_as_of"), F.col("_on_day.show_id")),
                         F.when(F.col("_any.n") == 1, F.col("_any.show.show_id")))
    outcome = (F.when(show_id.isNotNull(), "matched")
               .when(F.col("_any.n") > 0, "ambiguous").otherwise("unmatched"))
    return found.select(*obs.columns, show_id.alias("show_id"), outcome.alias("outcome"))


def canonicalize(names: DataFrame, dictionary: DataFrame, col: str = "artist") -> DataFrame:
    """Dictionary form of each distinct name: an equal entry, else the first entry (by
    position) containing the name, else the first entry contained in it, else the
    trimmed name. Comparisons ignore case and surrounding white space."""
    d = dictionary.select("position", "name", lower_key("name").alias("entry_lc"))
    n = names.select(col).distinct().withColumn("name_lc", lower_key(col))
    entries = d.select(F.col("entry_lc").alias("text"))
    keys = n.select(F.col("name_lc").alias("text"))
    name_in_entry = contained_pairs(entries.withColumnRenamed("text", "hay"),
                                    keys.withColumnRenamed("text", "needle"), []) \
        .select(F.col("needle").alias("name_lc"), F.col("hay").alias("entry_lc"), F.lit(2).alias("rule"))
    entry_in_name = contained_pairs(keys.withColumnRenamed("text", "hay"),
                                    entries.withColumnRenamed("text", "needle"), []) \
        .select(F.col("hay").alias("name_lc"), F.col("needle").alias("entry_lc"), F.lit(3).alias("rule"))
    rule = F.when(F.col("name_lc") == F.col("entry_lc"), 1).otherwise(F.col("rule"))
    pairs = (name_in_entry.unionByName(entry_in_name)
             .groupBy("name_lc", "entry_lc").agg(F.min("rule").alias("rule"))
             .select("name_lc", "entry_lc", rule.alias("rule")))
    hits = (pairs.join(d, "entry_lc")
            .groupBy("name_lc").agg(F.min_by("name", F.struct("rule", "position")).alias("entry")))
    return (n.join(hits, "name_lc", "left")
            .select(col, F.coalesce("entry", strip_ws(col)).alias("canonical"),
                    F.col("entry").isNotNull().alias("matched")))


def keep_listed(rows: DataFrame, dictionary: DataFrame, col: str = "artist",
                mode: str = "contains") -> DataFrame:
    """Rows whose ``col`` equals (exact) or contains / is contained in (contains) an
    entry of the dictionary; each row once."""
    entries = dictionary.select(lower_key("name").alias("entry_lc")).where(F.length("entry_lc") > 0)
    names = rows.select(lower_key(col).alias("name_lc")).where(F.length("name_lc") > 0)
    if mode == "exact":
        kept = names.join(entries.withColumnRenamed("entry_lc", "name_lc"), "name_lc", "left_semi")
    elif mode == "contains":
        inside = contained_pairs(entries.select(F.col("entry_lc").alias("hay")),
                                 names.select(F.col("name_lc").alias("needle")), []) \
            .select(F.col("needle").alias("name_lc"))
        around = contained_pairs(names.select(F.col("name_lc").alias("hay")),
                                 entries.select(F.col("entry_lc").alias("needle")), []) \
            .select(F.col("hay").alias("name_lc"))
        kept = inside.unionByName(around)
    else:
        raise ValueError(f"unknown mode: {mode}")
    return rows.withColumn("name_lc", lower_key(col)).join(kept.distinct(), "name_lc", "left_semi") \
        .drop("name_lc")


def drop_listed(rows: DataFrame, phrases: DataFrame, col: str = "title") -> DataFrame:
    """Rows whose ``col`` contains none of the phrases, ignoring case."""
    hit = contained_pairs(rows.select(F.lower(F.col(col)).alias("hay")),
                          phrases.select(F.lower("phrase").alias("needle")), []) \
        .select(F.col("hay").alias("_lc")).distinct()
    return rows.withColumn("_lc", F.lower(F.col(col))).join(hit, "_lc", "left_anti").drop("_lc")
