"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots. Slot ``i`` belongs to the source whose span of the cumulative weights holds
the van der Corput point of ``i``, so every stretch of the mix is close to the target weights. A source's
documents, shuffled, are cut into blocks of equal word counts, and its slots take these blocks in turn; when
all are used, the blocks come round again.

Words are runs of characters other than ASCII white space. A null text has no words and is never taken, nor is
an empty one. A null source is a source of its own and ranks last. Repeated rows are separate documents.
Reruns over the same table give the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxoffice.llm.working import kept

WORD_PATTERN = "[^ \\t\\n\\x0B\\f\\r]+"
# The table of sources, at under 100 bytes a row, is broadcast up to this many; beyond, it is joined by a shuffle.
BROADCAST_SOURCES = 50_000


def word_count(text: str = "text"):
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, limit: float) -> DataFrame:
    """Words to take from every source.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources in code-point order, null last, take
    the ``weights`` in turn. Targets add up to ``share`` of all words; none exceeds ``limit`` times its source,
    and what a full source can't take is shared among the others by weight.
    """
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights)).cast("int"))
    ranked = ranked.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(limit)))
    # Sources fill up in the order of most / weight. Before each, see what level the still open ones would reach.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "rank")
    everything = Window.partitionBy()
    levels = ranked.withColumns({
        "full": F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
        "open": F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
        "wanted": F.sum("source_size").over(everything) * F.lit(float(share)),
    }).withColumn("level", (F.col("wanted") - F.col("full")) / F.col("open"))
    fits = F.col("level") * F.col("weight") <= F.col("most")
    level = F.min(F.when(fits, F.struct(F.col("most") / F.col("weight"), F.col("rank"), F.col("level")))).over(everything)
    target = F.least(F.col("most"), F.coalesce(level["level"] * F.col("weight"), F.col("most")))
    return levels.select("source", "source_size", "rank", target.alias("target"))


def _in_source_order(docs: DataFrame, sizes: DataFrame, rows_per_bucket: int = 2000) -> DataFrame:
    """Add ``start``: the words before a document in its source's shuffled order.

    Documents are ordered by a seeded hash. Its leading part deals every source into even buckets, so that
    running totals never need one task to hold a whole source. ``sizes`` holds the order and size of every row.
    """
    buckets = max(1, sizes.count() // rows_per_bucket)
    bucket = F.floor((F.col("order") / F.lit(2.0**64) + 0.5) * buckets)
    hashed = docs.withColumn("bucket", bucket)
    before = Window.unboundedPreceding, -1
    totals = sizes.withColumn("bucket", bucket).groupBy("rank", "bucket").agg(F.sum("size").alias("words"))
    offset = F.sum("words").over(Window.partitionBy("rank").orderBy("bucket").rowsBetween(*before))
    offsets = totals.select("rank", "bucket", F.coalesce(offset, F.lit(0)).alias("offset"))
    inside = F.sum("size").over(Window.partitionBy("rank", "bucket").orderBy("order").rowsBetween(*before))
    return (hashed.withColumn("inside", F.coalesce(inside, F.lit(0))).join(offsets, ["rank", "bucket"])
            .withColumn("start", F.col("offset") + F.col("inside")))


def mix_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, limit: float = 2.0,
             block_words: int = 2000, seed: int = 5, carry: Sequence[str] | None = None) -> DataFrame:
    """One row per document: ``row`` with its columns (or those in ``carry``), ``size``, ``source_size``, ``target`` and ``spans``.

    ``docs`` has doc_id, text and source. A span says that the mix takes ``words`` words from the document's
    word ``first`` on (from 0), at place ``slot`` of the mix, in round ``round`` through the source. Places
    are ordered but not gapless.
    """
    sized = docs.select(F.struct(*(carry or docs.columns)).alias("row"), "source", word_count().alias("size"),
                        F.xxhash64(F.lit(seed), "doc_id", "text").alias("order"))
    narrow = kept(sized.drop("row"))
    sizes = narrow.groupBy("source").agg(F.sum("size").alias("source_size"))
    blocks = F.ceil(F.col("source_size") / block_words)
    rounds = F.coalesce(F.floor(F.col("target") / F.col("source_size")), F.lit(0))
    rest = F.round(F.col("target") - F.col("rounds") * F.col("source_size")).cast("long")
    targets = source_targets(sizes, weights, share, limit).withColumn("blocks", blocks).withColumn("rounds", rounds)
    targets = targets.withColumn("rest", rest)
    targets = targets.withColumn("slots", F.col("rounds") * F.col("blocks") + F.ceil(F.col("rest") / block_words))
    upto = F.sum("slots").over(Window.orderBy("rank"))
    targets = kept(targets.withColumn("low", upto - F.col("slots")))
    slots, sources = targets.agg(F.coalesce(F.sum("slots"), F.lit(0)), F.count("*")).first()
    slots = max(1, slots)

    # A source owns a run of points on the line of cumulative weights. Reversing a point's bits gives the van der
    # Corput place at which the schedule comes to it; the point's rank in the run gives the block to take.
    bits = max(1, (slots - 1).bit_length())
    point = f"((low + turn * blocks + block) * {1 << bits}) div {slots}"
    slot = f"cast(conv(reverse(lpad(bin({point}), {bits}, '0')), 2, 10) as bigint)"
    spans = f"""
        flatten(transform(sequence(0L, rounds), turn -> transform(
            sequence(start div {block_words}, (start + size - 1) div {block_words}),
            block -> struct({slot} as slot, turn as round,
                greatest(block * {block_words}, start) - start as first,
                greatest(0L, least((block + 1) * {block_words}, start + size, if(turn < rounds, source_size, rest))
                    - greatest(block * {block_words}, start)) as words))))"""

    def with_targets(rows: DataFrame) -> DataFrame:
        side = F.broadcast(targets) if sources <= BROADCAST_SOURCES else targets
        return rows.join(side, rows["source"].eqNullSafe(side["source"])).drop("source")

    placed = _in_source_order(with_targets(sized), with_targets(narrow))
    taken = F.when(F.col("size") > 0, F.filter(F.expr(spans), lambda span: span["words"] > 0))
    empty = F.expr("array()").cast("array<struct<slot:bigint,round:bigint,first:bigint,words:bigint>>")
    return placed.select("row", "size", "source_size", "target", F.coalesce(taken, empty).alias("spans"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents, in its order and the columns of ``docs``: one row for each round that takes a document.

    Documents stay whole and stand at the slot where they begin, so every stretch of rows is close to the target
    weights. One that a target's end cuts keeps its first words. ``n_chars``, where present, follows the text.
    """
    plan = mix_plan(docs, **options)
    # A round's spans follow one another through the document; the first has the slot where it begins.
    rounds = F.expr("""transform(array_distinct(spans.round), r -> struct(
        filter(spans, s -> s.round = r)[0].slot as slot,
        aggregate(filter(spans, s -> s.round = r), 0L, (t, s) -> t + s.words) as words))""")
    uses = plan.select("row", "size", F.inline(rounds)).orderBy("slot", "row.doc_id")
    cut = F.array_join(F.slice(F.regexp_extract_all("row.text", F.lit("[ \\t\\n\\x0B\\f\\r]*" + WORD_PATTERN), F.lit(0)),
                               F.lit(1), F.col("words").cast("int")), "")
    text = F.when(F.col("words") == F.col("size"), F.col("row.text")).otherwise(cut)
    out = uses.withColumn("text", text)
    return out.select(*[F.col("text") if c == "text" else F.length("text").cast("long").alias(c) if c == "n_chars"
                        else F.col("row")[c].alias(c) for c in docs.columns])


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """The standard mix by document: its source's size and target, the words taken, and the ``spans`` with their slots."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", "source")
    taken = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["words"])
    return mix_plan(docs, carry=["doc_id"]).select("row.doc_id", "size", "source_size", "target", taken.alias("taken"), "spans")
