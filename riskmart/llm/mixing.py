"""Mixing of document sources to target weights.

The words of each source, in doc_id order, form one stream that is cut into blocks of a
fixed length. A source's target decides how many slots it fills in the mixed output. Every
slot picks its output shard independently and evenly, so the slots per source in a shard are
a multinomial draw while each source's total stays on target. A slot maps to a block through
a pseudorandom permutation of the source's block numbers, a new one for each pass over the
source, and joins the block by that number. So a block is used again only after all others
of its source have been.

Everything is a DataFrame expression. Positions in a stream come from running sums within
hashed buckets plus one offset per bucket, so a source with most of the words is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskmart.session import checkpoint, fresh_dir
from riskmart.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SPACED_WORD = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+(?:[\x20\x09-\x0D]+\z)?"
MAX_PASSES = 3
BUCKETS = 1024
BLOCK_WORDS = 64
SHARD_SLOTS = 8192
_PERMUTATION_ROUNDS = 8
#: A prime above any number of blocks that a source can have here.
_STRIDE = 2_147_483_647


def source_targets(sizes: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """How many words each source should give, from ``source_key``, ``source`` and ``size``.

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on. They share as
    many words as all documents have, but none gives more than ``max_passes`` times its own;
    what is left over is shared again by weight among the others.
    """
    sources = sizes.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    limit = max_passes * F.col("source_size")
    weighted = sources.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1).withColumn("most", limit / F.col("weight"))
    # With sources sorted by what a unit of weight can take, the shared level peaks at the first source below its limit.
    everything = Window.partitionBy(F.lit(1))
    earlier = Window.partitionBy(F.lit(1)).orderBy("most", "source_key").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    level = F.max("level").over(everything)
    return weighted.withColumn("level", left / weights).select(
        "source_key", "source_size", F.least(limit.cast("double"), F.col("weight") * level).alias("target")
    )


def _permuted(slot: Column, n: Column, seed: Column) -> Column:
    """A pseudorandom permutation of 0 to n-1: a stride, then rounds that swap pairs or not."""
    start = (slot * F.lit(_STRIDE) + F.pmod(F.xxhash64(seed), n)) % n

    def swap(value: Column, turn: Column) -> Column:
        partner = F.pmod(F.xxhash64(seed, turn) - value, n)
        return F.when(F.xxhash64(seed, turn, F.greatest(value, partner)) % 2 == 0, partner).otherwise(value)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_PERMUTATION_ROUNDS)), start, swap)


def mix_sources(rows: DataFrame, block_words: int = BLOCK_WORDS, max_passes: int = MAX_PASSES, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Draw the mix from ``row`` (a unique number), ``doc_id``, ``source`` and ``size`` in words.

    Returns two tables. The first has all rows of the input with ``source_size`` and
    ``target``. The second has what the mix takes: ``row``, ``shard``, ``slot``, ``pass``,
    ``from_word`` (within the document) and ``words``. Rows of size 0 give nothing. Null
    sources are one source. The draw depends on the ids, sources and sizes alone.
    """
    keyed = rows.withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    keyed = checkpoint(keyed.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "size"), F.lit(BUCKETS))))
    targets = checkpoint(
        source_targets(keyed, max_passes)
        .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
        .withColumn("slots", F.coalesce(F.round(F.col("target") * F.col("blocks") / F.nullif("source_size", F.lit(0))), F.lit(0)).cast("long"))
    )
    total = targets.agg(F.sum("slots")).first()[0] or 0
    shards = -(-total // SHARD_SLOTS) or 1

    filled = keyed.where("size > 0")
    within = Window.partitionBy("source_key", "bucket").orderBy("doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = filled.groupBy("source_key", "bucket").agg(F.sum("size").alias("words"))
    offsets = offsets.select("source_key", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    placed = filled.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0))).join(offsets, ["source_key", "bucket"])
    placed = checkpoint(placed.select("source_key", "row", "size", (F.col("start") + F.col("offset")).alias("start")))

    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    pieces = placed.withColumn("block", F.explode(F.sequence(first, last)))
    block_start = F.col("block") * block_words
    from_word = F.greatest(block_start, "start") - F.col("start")
    to_word = F.least(block_start + block_words, F.col("start") + F.col("size")) - F.col("start")
    opens = (block_start >= F.col("start")).alias("opens")
    pieces = pieces.select("source_key", "row", "block", from_word.alias("from_word"), (to_word - from_word).alias("words"), opens)

    known = pieces.where("opens").select("source_key", "block").join(targets.where("slots > 0").select("source_key", "blocks", "slots"), "source_key")
    slots = known.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1))))
    slots = slots.withColumn("slot", F.col("block") + F.col("pass") * F.col("blocks")).where("slot < slots")
    drawn = slots.select(
        "source_key", "pass", "slot",
        F.pmod(F.xxhash64("source_key", "slot", F.lit(seed)), F.lit(shards)).alias("shard"),
        _permuted(F.col("block"), F.col("blocks"), F.xxhash64("source_key", "pass", F.lit(seed))).alias("block"),
    )
    taken = drawn.join(pieces.drop("opens"), ["source_key", "block"]).select("row", "shard", "slot", "pass", "from_word", "words")
    return keyed.join(targets.select("source_key", "source_size", "target"), "source_key").drop("source_key", "bucket"), taken


def mixture_report(docs: DataFrame) -> DataFrame:
    """Per document, its size in words, its source's size and target, and the words the mix takes.

    Null and blank texts have size 0 and give nothing. Rows that repeat a ``doc_id`` count
    as documents of their own.
    """
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), size.alias("size"))
    documents, taken = mix_sources(checkpoint(rows.withColumn("row", F.monotonically_increasing_id())))
    words = taken.groupBy("row").agg(F.sum("words").alias("taken"))
    return documents.join(words, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, block_words: int = 2048) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``: one row per document and pass over its source.

    A row's text is what the mix takes of the document in that pass, in order and with its
    white space; ``n_chars``, where there is one, follows the text. Documents without words
    cannot be weighed by words and stay as they are.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "mix-input")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = checkpoint(numbered.select(F.col("_row").alias("row"), "doc_id", "source", size.alias("size")))
    _, taken = mix_sources(rows, block_words)
    parts = taken.groupBy("row", "pass").agg(F.sort_array(F.collect_list(F.struct("from_word", "words"))).alias("_parts"))
    words = F.regexp_extract_all("text", F.lit(SPACED_WORD), F.lit(0))
    joined = numbered.join(parts.withColumnRenamed("row", "_row"), "_row").withColumn("_words", words)
    text = F.array_join(F.flatten(F.transform("_parts", lambda p: F.slice("_words", p["from_word"].cast("int") + 1, p["words"].cast("int")))), "")
    blank = numbered.join(rows.where("size = 0").select(F.col("row").alias("_row")), "_row", "left_semi")
    mixed = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(docs.columns).unionByName(blank.select(docs.columns))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents and report what each gives."""
    return mixture_report(read_table(spark, data_dir, "documents"))
