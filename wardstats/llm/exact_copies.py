"""Exact duplicates by deterministic block naming.

Every text is cut into fixed-size blocks.  The distinct blocks are sorted, and
a block's place in that order becomes its integer name.  Then adjacent names
are paired and the distinct pairs are sorted and named in the same way, until
each text has one name.  Two texts of as many levels share their last name
exactly if they are equal.

Blocks meet by a 128-bit key instead of their bytes, so texts cross the
network once.  The keys are certified on the data: there must be as many
distinct keys as distinct blocks.  If two blocks ever share a key, naming
starts again with another seed.

Null text counts as empty, and all empty texts are equal.  Of equal texts the
row with the largest id stays; a null id is smaller than any other.  Rows that
repeat both id and text are told apart by a running number, and one stays.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4096


def _text_bytes(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def name_in_order(keys: DataFrame) -> DataFrame:
    """Distinct rows of ``keys`` with their place in sorted order as ``name``."""
    columns = keys.columns
    ordered = keys.distinct().repartitionByRange(*columns).sortWithinPartitions(*columns)
    # The written result fixes the names, however often a task is run again.
    return ordered.withColumn("name", F.monotonically_increasing_id()).checkpoint()


def _blocks(texts: DataFrame, size: int, seed: int) -> DataFrame:
    """One row per block of each text: its owner, place, two-part key and bytes."""
    parts = F.greatest(F.lit(1), F.ceil(F.octet_length("bytes") / size)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), parts - 1),
                      lambda i: F.substring(F.col("bytes"), i * size + 1, F.lit(size)))
    return (texts.select("id", "digest", parts.alias("parts"), F.posexplode(cut).alias("place", "block"))
            .withColumn("a", F.xxhash64(F.lit(2 * seed), "block"))
            .withColumn("b", F.xxhash64(F.lit(2 * seed + 1), "block")))


def _certified(texts: DataFrame, size: int) -> DataFrame:
    """Blocks with keys that no two different blocks share."""
    for seed in count():
        blocks = _blocks(texts, size, seed)
        shared = (blocks.select("a", "b", "block").distinct()
                  .groupBy("a", "b").count().where("count > 1").limit(1).count())
        if not shared:
            return (blocks.groupBy("id", "digest", "parts", "place", "a", "b")
                    .agg(F.count(F.lit(1)).alias("rows")))


def name_texts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``id``, ``digest``, ``rows``, ``level`` and ``name`` of each distinct (id, text).

    Texts are equal exactly if ``level`` and ``name`` are.  ``digest`` is the
    SHA-256 of the text, which tells rows that share an id apart, and ``rows``
    counts the rows that repeat both.
    """
    texts = (documents.select(F.col(id_column).alias("id"), _text_bytes(text_column).alias("bytes"))
             .withColumn("digest", F.sha2("bytes", 256)))
    keyed, finished = _certified(texts, block_bytes), []
    while True:
        named = keyed.join(name_in_order(keyed.select("a", "b")), ["a", "b"]).drop("a", "b").checkpoint()
        finished.append(named.where("parts = 1").select(
            "id", "digest", "rows", F.lit(len(finished)).alias("level"), "name"))
        longer = named.where("parts > 1")
        if longer.isEmpty():
            return reduce(DataFrame.unionAll, finished)
        # Adjacent names form the next level's keys; a last name without a
        # partner is paired with -1, which names nothing.
        side = F.col("place") % 2
        keyed = (longer.groupBy("id", "digest", "rows", F.ceil(F.col("parts") / 2).cast("int").alias("parts"),
                                F.floor(F.col("place") / 2).alias("place"))
                 .agg(F.max(F.when(side == 0, F.col("name"))).alias("a"),
                      F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(-1)).alias("b")))


def find_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, the id kept for its text, the group's size and the verdict."""
    named = name_texts(documents, id_column, text_column)
    groups = named.groupBy("level", "name").agg(F.max("id").alias("keep_id"),
                                                F.sum("rows").alias("group_size"))
    return (named.join(groups, ["level", "name"])
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows"))))
            .select(F.col("id").alias("doc_id"), "keep_id", "group_size",
                    (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def drop_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows that stay, with all their columns."""
    def key(row_id: str, digest: Column) -> Column:
        return F.concat_ws(":", F.col(row_id).cast("string"), digest)

    name = "text_key"
    while name in documents.columns:
        name += "_"
    kept = (find_copies(documents, id_column, text_column).where("kept")
            .select(key("doc_id", F.col("text_sha256")).alias(name)))
    return (documents.withColumn(name, key(id_column, F.sha2(_text_bytes(text_column), 256)))
            .join(kept, name, "left_semi").dropDuplicates([name]).drop(name))
