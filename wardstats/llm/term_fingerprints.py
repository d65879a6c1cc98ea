"""Fingerprints of texts from the terms that tell documents apart.

Terms that most documents use say little, and terms seen once or twice are
often typing errors.  The lexicon keeps those between: a band of inverse
document frequency.  A fingerprint hashes the sorted distinct lexicon terms of
a text, once for each of several randomised subsets of the lexicon.  An edit
changes only the subsets that hold one of its terms, so edited copies share
many hashes, and unrelated texts hardly any.

Subsets come at doubling sparseness, since one that suits a note would hold
hundreds of terms of a book.  A text uses the LEVELS densest ones at which it
has TERMS terms at most.  Texts are compared where their levels overlap.

Equal texts have equal fingerprints.  Null is an empty text.  A text without a
lexicon term is named by the hash of the whole text, and is like equal texts
only.  Rows may repeat, and rows without an id are fingerprinted as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstats.llm.stored import stored

# Lexicon terms occur in at least this many documents, and in this share of them at most.
MIN_DOCUMENTS = 3
MAX_SHARE = 0.1

TERMS = 64
SLOTS = 32
LEVELS = 3
MOST_LEVELS = 32

# ASCII characters other than letters and digits separate terms.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _term_hashes(text: Column) -> Column:
    """Hashes of the distinct terms of a text, ignoring case."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), _SEPARATORS))
    return F.transform(F.array_remove(words, ""), lambda word: F.xxhash64(word))


def fit_lexicon(documents: DataFrame, text_column: str = "text", min_documents: int = MIN_DOCUMENTS,
                max_share: float = MAX_SHARE) -> DataFrame:
    """The hashes of all terms in the band, counted over all documents, as one column ``term``."""
    most = max(min_documents, max_share * documents.count())
    counts = (documents.select(F.explode(_term_hashes(F.col(text_column))).alias("term"))
              .groupBy("term").agg(F.count(F.lit(1)).alias("documents")))
    return stored(counts.where(F.col("documents").between(min_documents, most)).select("term"))


def fingerprint_texts(documents: DataFrame, lexicon: DataFrame, id_columns: tuple[str, ...] = ("doc_id",),
                      text_column: str = "text") -> DataFrame:
    """The id columns of every row with the ``fingerprint`` of its text.

    Only terms that some subset of a text's level holds are looked up in the
    lexicon, so a long text costs no more than a short one.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    level = F.greatest(F.lit(0), F.ceil(F.log2(F.size("terms") / TERMS)))
    rows = documents.select(F.struct(*id_columns).alias("row"), F.xxhash64(text).alias("a"),
                            F.xxhash64(F.lit(1), text).alias("b"), _term_hashes(text).alias("terms"))
    # One number names a row and tells its level, so that its terms travel in few bytes.
    rows = stored(rows.withColumn("level", F.least(F.lit(MOST_LEVELS - LEVELS), level).cast("long")).select(
        "row", "a", "b", (F.monotonically_increasing_id() * MOST_LEVELS + F.col("level")).alias("name"),
        F.expr("filter(terms, term -> term & (shiftleft(1L, int(level)) - 1) = 0)").alias("terms")))
    known = rows.select("name", F.explode("terms").alias("term")).join(lexicon, "term").repartition("name")
    # Zeros at the end of a term's hash say how sparse a subset still holds it, other bits which one.
    low = F.col("term").bitwiseAND((1 << MOST_LEVELS) - 1).bitwiseOR(1 << MOST_LEVELS)
    sparsest = F.bit_count((low - 1).bitwiseAND(F.bitwise_not(low)))
    densest = (F.col("name") % MOST_LEVELS).cast("int")
    held = known.select("name", "term", F.shiftrightunsigned("term", 40).bitwiseAND(SLOTS - 1).alias("slot"),
                        F.explode(F.sequence(densest, F.least(densest + LEVELS - 1, sparsest))).alias("level"))
    hashes = held.groupBy("name", "level", "slot").agg(F.xxhash64("slot", F.sort_array(F.collect_list("term"))).alias("hash"))
    entry = F.concat(F.lpad(F.col("level").cast("string"), 2, "0"), F.right(F.lpad(F.hex("hash"), 6, "0"), F.lit(6)))
    prints = hashes.groupBy("name").agg(F.concat_ws(",", F.sort_array(F.collect_list(entry))).alias("found"))
    named = F.concat(F.lit("="), F.lower(F.hex("a")), F.lower(F.hex("b")))
    return (rows.select("row", "a", "b", "name").join(prints, "name", "left")
            .select("row.*", F.coalesce("found", named).alias("fingerprint")))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal subset hashes of two fingerprints, from 0 to 1."""
    # A lambda over a single element names a value, which would otherwise be computed for every hash.
    name = lambda value, use: F.transform(F.array(value), use)[0]
    level = lambda hashes, place: F.left(F.element_at(hashes, place), F.lit(2))

    def compare(pair: Column) -> Column:
        # Both texts have hashes from the higher first level up to the lower last one.
        ends = F.struct(F.greatest(level(pair["a"], 1), level(pair["b"], 1)).alias("low"),
                        F.concat(F.least(level(pair["a"], -1), level(pair["b"], -1)), F.lit("~")).alias("high"))
        kept = lambda hashes: name(ends, lambda e: F.filter(hashes, lambda h: h.between(e["low"], e["high"])))
        return name(F.struct(kept(pair["a"]).alias("a"), kept(pair["b"]).alias("b")), overlap)

    def overlap(pair: Column) -> Column:
        both = F.size(F.array_intersect(pair["a"], pair["b"]))
        return F.coalesce(F.try_divide(both, F.size(pair["a"]) + F.size(pair["b"]) - both), F.lit(0.0))

    split = F.struct(F.split(one, ",").alias("a"), F.split(other, ",").alias("b"))
    return (F.when(one == other, 1.0).when(one.startswith("=") | other.startswith("="), 0.0)
            .otherwise(name(split, compare)))
