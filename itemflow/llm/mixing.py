"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots of about equally many words.  Points of the golden-ratio sequence, mapped
through the cumulative target shares, give each slot a source, so every stretch of the mix holds
the sources in nearly their target shares.  A source's documents, shuffled and laid end to end as often
as its target asks, are cut at the target and dealt evenly to its slots in order.  So each source gives
its target at any size of the corpus; one too small to get a slot shares that of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemflow.llm.common import number_rows, running_total, save

#: How often a source may be repeated.
MOST_REPEATS = 3
#: 2^31 divided by the golden ratio: multiples of it, modulo 2^31, spread evenly at any length.
GOLDEN_STEP = 1327217885
#: The unit interval is cut into so many cells to join slots with the sources' shares by key.
CELLS = 4096
#: Words of a slot: it grows with the corpus between these.
SHORTEST_SLOT, LONGEST_SLOT = 64, 4096


def word_count(text):
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """One row per source with its ``target`` words.

    Sources in code point order (null last) weigh 1, 2, 3, repeating, and share the words of all
    documents.  No target exceeds ``most_repeats`` times the source's own size; the excess goes to the
    others by weight.  Sorted by the share at which each source reaches that limit, the sources at
    the limit come first, so one running sum finds them all.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(by_name))
               .withColumn("weight", (F.col("source_no") - 1) % 3 + 1)
               .withColumn("most", F.col("source_size") * most_repeats))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before, everything = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    sources = (sources
               .withColumn("words_left", F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0)))
               .withColumn("weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
               .withColumn("level", F.when(F.col("most") * F.col("weight_left") > F.col("words_left") * F.col("weight"),
                                           F.col("words_left") / F.col("weight_left"))))
    level = F.max("level").over(everything)  # words for each unit of weight, among sources below their limit
    return sources.select("source", "source_no", "source_size", F.coalesce(
        F.least(F.col("most").cast("double"), F.col("weight") * level), F.col("most").cast("double")).alias("target"))


def schedule_slots(targets: DataFrame, slots: int) -> DataFrame:
    """The mix as ``(slot, source_no, block_no)``: which block of which source fills each slot.

    Every source with a target gets at least one block.
    """
    spark = targets.sparkSession
    by_no = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    all_words = F.sum("target").over(Window.partitionBy())
    shares = (targets.where("target > 0").withColumn("high", F.sum("target").over(by_no) / all_words)
              .withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("source_no")), F.lit(0.0))))
    cells = shares.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))))
    step = max(1, int(slots ** 0.5))
    points = (spark.range(slots).withColumnRenamed("id", "slot")
              .withColumn("point", F.col("slot") % 2**31 * GOLDEN_STEP % 2**31 / 2**31)
              .withColumn("cell", F.floor(F.col("point") * CELLS)))
    placed = (points.join(cells, "cell").where("point >= low and point < high")
              .select("slot", "source_no", F.floor(F.col("slot") / step).alias("stretch"), F.lit(1).alias("one")))
    ranked = save(running_total(placed, "source_no", "stretch", [F.col("slot")], "one", "block_no")
                  .select("slot", "source_no", "block_no"), "slots")
    without = shares.join(ranked.select("source_no").distinct(), "source_no", "left_anti")
    return ranked.union(without.select(F.floor(F.col("low") * slots).alias("slot"), "source_no", F.lit(0).cast("long")))


def _cut_into_blocks(laid: DataFrame) -> DataFrame:
    """Pieces ``(row, pass, source_no, block_no, first_word, words)`` of documents that start at word ``start`` of their source.

    The first ``goal`` words of the repeated source are cut into ``blocks`` blocks, whose lengths differ by one word at most.
    """
    passes = (laid.where("start < goal").withColumn("pass", F.explode(F.expr("sequence(0L, (goal - start - 1) div source_size)")))
              .withColumn("begin", F.expr("pass * source_size + start"))
              .withColumn("stop", F.expr("least(begin + size, goal)"))
              .withColumn("short", F.expr("goal div blocks"))  # length of a block; the first `longer` ones hold a word more
              .withColumn("longer", F.expr("goal % blocks")))
    block_of = ("if({0} < longer * (short + 1), {0} div (short + 1), longer + ({0} - longer * (short + 1)) div greatest(short, 1L))").format
    start_of = "({0} * short + least({0}, longer))".format
    return (passes.withColumn("block_no", F.explode(F.expr(f"sequence({block_of('begin')}, {block_of('(stop - 1)')})")))
            .withColumn("from", F.expr(f"greatest(begin, {start_of('block_no')})"))
            .withColumn("to", F.expr(f"least(stop, {start_of('(block_no + 1)')})"))
            .selectExpr("row", "pass", "source_no", "block_no", "`from` - begin as first_word", "`to` - `from` as words"))


def mix_sources(docs: DataFrame, row: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Return the documents with sizes and targets, and the pieces of them that the mix takes.

    Needs ``doc_id``, ``text`` and ``source``; other columns are ignored.  Pieces are
    ``(row, slot, pass, first_word, words)``, where ``row`` numbers the documents of the first result; ``row``
    names a column of ``docs`` that holds such numbers already.
    A document is taken at most three times whole.  Documents without words are never taken.  The
    order within a source depends only on ids, or on the texts of those without one, so a rerun gives the same mix.
    """
    number = F.col(row) if row else F.monotonically_increasing_id()
    place = F.xxhash64(F.coalesce("doc_id", F.xxhash64("text")), F.lit("mix"))
    sized = save(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), place.alias("place"), number.alias("row")), "sizes")
    rows, words = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    block = max(SHORTEST_SLOT, min(LONGEST_SLOT, words >> 20))
    targets = save(source_targets(sized), "targets")
    slots = schedule_slots(targets, -(-words // block))
    goals = save(targets.join(slots.groupBy("source_no").agg(F.count("*").alias("blocks")), "source_no")
                 .select("source_no", "blocks", F.greatest(F.round("target").cast("long"), F.lit(1)).alias("goal")), "goals")
    stretches = max(1, int(rows ** 0.5))
    sized = sized.join(targets, sized.source.eqNullSafe(targets.source)).drop(targets.source)
    shuffled = sized.where("size > 0").withColumn("stretch", F.pmod(F.col("place"), F.lit(stretches)))
    laid = running_total(shuffled, "source_no", "stretch", [F.col("place"), F.col("doc_id"), F.col("row")], "size", "start")
    pieces = _cut_into_blocks(laid.join(goals, "source_no"))
    return sized, pieces.join(slots, ["source_no", "block_no"]).select("row", "slot", "pass", "first_word", "words")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes of it."""
    sized, pieces = mix_sources(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"))
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return sized.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The texts that the mix takes, in the columns of ``docs``: a row for each pass over a document.

    A pass that takes a document in part keeps those words, joined by single spaces.
    """
    rows = number_rows(docs)
    sized, pieces = mix_sources(rows, "_row")
    takes = pieces.groupBy("row", "pass").agg(F.min("first_word").alias("first_word"), F.sum("words").alias("words"))
    takes = save(takes.join(sized.select("row", "size"), "row").select(
        F.col("row").alias("_row"), F.struct("size", "first_word", "words").alias("_take")), "takes")
    size, first_word, taken = (F.col(f"_take.{c}") for c in ("size", "first_word", "words"))
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    part = F.array_join(F.slice(words, (first_word + 1).cast("int"), taken.cast("int")), " ")
    text = F.when(taken == size, F.col("text")).otherwise(part)
    # Takes grow with the texts, so both are sorted by row at every size.
    return rows.hint("merge").join(takes, "_row").withColumn("text", text).select(*docs.columns)
