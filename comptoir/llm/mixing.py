"""Mixing text sources to target weights, in fixed-length blocks of words.

The words of each source, in a fixed order of its documents, are packed into blocks.  The
output has as many block slots as the targets ask for.  A pseudorandom permutation deals the
slots of all sources over the output shards, so the number of blocks a shard gets from each
source is a multinomial draw, conditioned on the totals that meet the targets.  The ``k``-th
slot of a source takes the block that the source's own permutation puts at index ``k``,
and slots meet blocks in a join on that index.  All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from comptoir.llm.shared import WORD, stored, table

BLOCK_WORDS = 128
SHARD_BLOCKS = 8192
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
BUCKETS = 1024
ROUNDS = 12
SLOT_CHUNK = 4096


def permuted(index: Column, size: Column, seed: Column) -> Column:
    """The place of ``index`` in a pseudorandom permutation of ``0 .. size - 1``.

    Every round pairs each index with its mirror image around a random point and swaps the
    pair or leaves it, by a hash of the pair; any sequence of such rounds is a permutation.
    """
    def step(x: Column, r: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(seed, r), size) - x, size)
        return F.when(F.xxhash64(seed, r, F.greatest(x, mirror)) % 2 == 0, mirror).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("bigint"), step)


def _targets(totals: DataFrame) -> DataFrame:
    """Targets, blocks and slots of each source, from its key ``s`` and ``source_size``; one row per source.

    A source's target is its weight times one common level, or ``MOST_COPIES`` times its size if that is less.
    """
    order = Window.orderBy(F.col("s") == "", "s")
    weigh = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(order) - 1) % len(WEIGHTS) + 1)
    most = totals.withColumn("w", weigh).withColumn("most", (MOST_COPIES * F.col("source_size")).cast("double"))
    # Sources reach their limit in the order of limit over weight, as the level rises.
    full = Window.orderBy(F.col("most") / F.col("w"), "s")
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    level = (SHARE * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / (
        F.sum("w").over(full.rowsBetween(0, Window.unboundedFollowing)))
    levels = most.withColumn("level", level).withColumn(
        "level", F.min(F.when(F.col("level") <= F.col("most") / F.col("w") + 1e-9, F.struct(F.col("most") / F.col("w"), "s", "level"))
                       ).over(everything)["level"])
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS).cast("bigint")
    sized = levels.select("s", "source_size", F.least("most", F.col("level") * F.col("w")).alias("target"), blocks.alias("blocks"))
    slots = F.when(F.col("source_size") > 0, F.round(F.col("target") * F.col("blocks") / F.col("source_size"))).otherwise(0)
    counted = sized.withColumn("slots", F.least(F.col("blocks") * MOST_COPIES, slots.cast("bigint")))
    return counted.withColumn("first_slot", F.sum("slots").over(order) - F.col("slots")).withColumn(
        "all_slots", F.sum("slots").over(everything))


def _slots(targets: DataFrame) -> DataFrame:
    """One row per slot: output ``shard``, ``place`` in it, the source's ``block`` that fills it, and which ``copy`` of it this is."""
    spread = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = targets.where("slots > 0").withColumn(
        "chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), (F.col("slots") - 1).cast("bigint"), F.lit(SLOT_CHUNK).cast("bigint"))))
    k = F.explode(F.sequence("chunk", F.least(F.col("chunk") + SLOT_CHUNK, "slots") - 1)).alias("k")
    slots = chunks.repartition(spread, "s", "chunk").select("s", "blocks", "first_slot", "all_slots", k)
    place = permuted(F.col("first_slot") + F.col("k"), F.col("all_slots"), F.lit("slots"))
    return slots.select(
        "s", permuted(F.col("k") % F.col("blocks"), F.col("blocks"), F.concat(F.col("s"), F.floor(F.col("k") / F.col("blocks")))).alias("block"),
        (F.floor(F.col("k") / F.col("blocks")) + 1).alias("copy"), place.alias("place")).select(
        "s", "block", "copy", F.floor(F.col("place") / SHARD_BLOCKS).alias("shard"), (F.col("place") % SHARD_BLOCKS).alias("place"))


def _rows(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as a struct, with its source key ``s``, ``bucket``, ``doc_id``, ``size`` and text hash."""
    return docs.select(
        F.struct("*").alias("row"), F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("s"),
        F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS)).alias("bucket"), "doc_id",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"), F.xxhash64("text").alias("hash"))


def _order() -> WindowSpec:
    """The order of a bucket's documents: equal rows may change places without any effect."""
    return Window.partitionBy("s", "bucket").orderBy("doc_id", "size", "hash")


def _placed(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every document's word positions within its source (``start``, ``end``), and the sources' targets."""
    light = stored(_rows(docs).drop("row"))
    buckets = light.groupBy("s", "bucket").agg(F.sum("size").alias("n"))
    targets = stored(_targets(light.groupBy("s").agg(F.sum("size").alias("source_size"))))
    before = F.sum("n").over(Window.partitionBy("s").orderBy("bucket")) - F.col("n")
    offsets = buckets.select("s", "bucket", before.alias("before")).join(targets.select("s", "source_size", "target"), "s")
    placed = light.withColumn("nth", F.row_number().over(_order())).withColumn(
        "end", F.sum("size").over(_order().rowsBetween(Window.unboundedPreceding, 0))).join(offsets, ["s", "bucket"])
    return placed.select("s", "bucket", "nth", "doc_id", "size", "source_size", "target",
                         (F.col("before") + F.col("end") - F.col("size")).alias("start"),
                         (F.col("before") + F.col("end")).alias("end")), targets


def _drawn(placed: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per document, block it has words in and slot that takes the block: the document's words ``low`` to ``high``.

    A block that no slot takes has one row without ``shard``, ``place`` and ``copy``.
    """
    last = F.greatest(F.floor((F.col("end") - 1) / BLOCK_WORDS), F.floor(F.col("start") / BLOCK_WORDS))
    pieces = placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS), last)))
    # The slots grow with the corpus, and the optimiser doesn't see it: never broadcast them.
    return pieces.join(_slots(targets).hint("merge"), ["s", "block"], "left").select(
        *placed.columns, (F.greatest("start", F.col("block") * BLOCK_WORDS) - F.col("start")).alias("low"),
        (F.least("end", (F.col("block") + 1) * BLOCK_WORDS) - F.col("start")).alias("high"), "copy", "shard", "place")


def mixture(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: its size in words, its source's size and target, the words taken, and the shards they go to.

    Sources in order of code points (null last) weigh ``WEIGHTS`` in turn and share ``SHARE`` times
    all words, none more than ``MOST_COPIES`` times its own size.  ``taken`` counts repeats and is at
    most ``MOST_COPIES`` times ``size``; a source's sum differs from its target by about a block.
    The result depends on the rows alone.  Null texts and texts without words have size 0 and
    take nothing; repeated rows are placed and taken as separate documents.
    """
    per_row = _drawn(*_placed(docs)).groupBy("s", "bucket", "nth", "doc_id", "size", "source_size", "target")
    used = F.col("shard").isNotNull() & (F.col("high") > F.col("low"))
    return per_row.agg(F.coalesce(F.sum(F.when(used, F.col("high") - F.col("low"))), F.lit(0)).cast("bigint").alias("taken"),
                       F.sort_array(F.collect_set(F.when(used, F.col("shard")))).alias("shards")).select(
        "doc_id", "size", "source_size", "target", "taken", "shards")


def _numbered_rows(docs: DataFrame) -> DataFrame:
    return _rows(docs).withColumn("nth", F.row_number().over(_order())).select("s", "bucket", "nth", "size", "row")


def mix_blocks(docs: DataFrame) -> DataFrame:
    """The mixture as it is trained on: one row per block of ``BLOCK_WORDS`` words, with its ``source``, output ``shard`` and ``place`` in it.

    Write it with ``repartition("shard").sortWithinPartitions("shard", "place")`` for files in mixed order.  Words are joined by single
    spaces; a source's last block may be shorter.  Rows have the fields that ``mixture`` describes for nulls and repeats.
    """
    drawn = _drawn(*_placed(docs)).where("shard is not null and high > low")
    cuts = drawn.groupBy("s", "bucket", "nth").agg(F.collect_list(F.struct("shard", "place", "start", "low", "high")).alias("cuts"))
    words = F.regexp_extract_all(F.col("row.text"), F.lit(WORD), F.lit(0))
    pieces = _numbered_rows(docs).join(cuts.hint("merge"), ["s", "bucket", "nth"]).select(
        F.col("row.source").alias("source"), F.explode(F.transform("cuts", lambda c: F.struct(
            c["shard"].alias("shard"), c["place"].alias("place"), c["start"].alias("start"),
            F.array_join(F.slice(words, (c["low"] + 1).cast("int"), (c["high"] - c["low"]).cast("int")), " ").alias("text")))).alias("piece"))
    # A block has at most BLOCK_WORDS pieces.
    joined = pieces.groupBy("piece.shard", "piece.place").agg(
        F.first("source").alias("source"), F.sort_array(F.collect_list(F.struct("piece.start", "piece.text"))).alias("pieces"))
    return joined.select("shard", "place", "source", F.array_join("pieces.text", " ").alias("text"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixture's texts by document, with all columns of ``docs``; ``mix_blocks`` has them in mixed order.

    The words that a document's first copies of blocks take form one row, and those of second
    copies another; a document of which nothing is taken is left out.  Words keep the white
    space before them, and texts taken whole are unchanged.  Rows have the fields that
    ``mixture`` describes for nulls and repeats.
    """
    taken = _drawn(*_placed(docs)).where("shard is not null and high > low")
    ranges = taken.groupBy("s", "bucket", "nth", "copy").agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("ranges"))
    words = F.regexp_extract_all(F.col("row.text"), F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    cut = F.array_join(F.flatten(F.transform("ranges", lambda r: F.slice(words, (r["low"] + 1).cast("int"), (r["high"] - r["low"]).cast("int")))), "")
    length = F.aggregate("ranges", F.lit(0).cast("bigint"), lambda n, r: n + r["high"] - r["low"])
    text = F.when(length == F.col("size"), F.col("row.text")).otherwise(cut)
    return _numbered_rows(docs).join(ranges.hint("merge"), ["s", "bucket", "nth"]).select(F.col("row").withField("text", text).alias("row")).select("row.*")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixture of the ``documents`` table."""
    return mixture(table(spark, data_dir, "documents"))
