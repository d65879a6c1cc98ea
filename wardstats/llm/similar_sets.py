"""Near duplicates: documents whose sets of word shingles have a high Jaccard similarity.

Sets are compared through parity sketches.  Each shingle falls into one piece
of a sketch by its hash, and the piece is the XOR of its shingles' hashes.  A
shingle in only one of two sets changes one piece at most, so the number of
pieces that differ is a lower bound of the symmetric difference.  Two similar
sets of known sizes differ in at most d shingles; with more than d pieces, one
piece at least is equal.  Joining on equal pieces, with piece counts set per
size band, therefore finds every similar pair.

Unrelated sets share pieces too, where both hold the same passage, and such
meetings connect most of a large collection.  So sets are told apart by parity
bits first, several bits for a shingle.  The bits in which two sets differ are a
lower bound of the symmetric difference as well, and a distance.  Each set
gathers around a hub, the set close to it that it shares most pieces with.  Hubs
that meet in a piece are compared once for all their sets: if they lie further
apart than their sets reach, no two of these are similar.  The other hubs, with
their sets, form clusters.  Where many hubs meet in a piece, as variants of one
text do, they are compared in blocks, which yield no more links than hubs.

Within a cluster, every set is verified against its best connected one.  Sets
that this leaves apart are compared with all others of similar size in the
cluster, in blocks of bounded size, by bits and then by shingles.  Shingles are
shipped only for sets with a partner within the bound.  Links are decided on the
shingle sets, never on sketches.

Null and empty texts have no shingles and link with nothing.  A text with fewer
words than a shingle has its whole sequence as one shingle.  Rows without an id
come back without a component and link nothing.  Rows that repeat an id belong
to one component.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstats.llm.components import connected_components
from wardstats.llm.stored import stored
from wardstats.llm.text_blocks import TextBlock, equal_groups, map_texts, mix, span_hashes, window_hashes

WORDS = 5
PERCENT = 80
# Shingles that one comparison block holds on each side.
BLOCK_SHINGLES = 1_000_000
# Hubs in a piece up to which each pair of them is a row.
FEW_HUBS = 16
# Bytes of parity bits that one block of hubs holds on each side.
BLOCK_BYTES = 1 << 20


def shingle_sets(block: TextBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, text by text, and their bounds."""
    words = block.words()
    hashes = span_hashes(block.lower(), words.starts, words.ends)
    found, starts = window_hashes(hashes, words.owner, width)
    owner = words.owner[starts]
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    whole = np.zeros(len(short), dtype=np.uint64)
    for i in range(width - 1):
        more = words.counts[short] > i
        at = words.bounds[short[more]] + i
        whole[more] = mix(whole[more] * np.uint64(31) + hashes[at] + np.uint64(i + 1))
    found, owner = np.concatenate([found, whole]), np.concatenate([owner, short])
    order, heads, _ = equal_groups(mix(found + mix(owner.astype(np.uint64))))
    first = order[heads]
    first = first[np.lexsort((found[first], owner[first]))]
    return found[first], np.searchsorted(owner[first], np.arange(len(block) + 1))


def set_names(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit name of each set, the same for equal sets."""
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(found + np.uint64(7)))])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def size_bands(largest: int) -> np.ndarray:
    """Upper ends of size bands that grow by a quarter."""
    ends = [1]
    while ends[-1] < largest:
        ends.append(max(ends[-1] + 1, ends[-1] * 5 // 4))
    return np.array(ends)


def sketch_pieces(found: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
    """Set number, piece key, band and spare pieces; similar, unequal sets share one key at least.

    A pair of sets meets in the band of its larger size, so a set is sketched
    for every band in which a larger partner may fall.  In each band, as many
    pieces as it has to spare can be left out of every set, if those that come
    last in one order of all keys are.
    """
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    ends = size_bands(int(sizes.max(initial=1)) * 100 // percent + 1)
    low, high = np.searchsorted(ends, sizes), np.searchsorted(ends, sizes * 100 // percent)
    made = [[np.zeros(0, dtype=t)] for t in (np.int64, np.uint64, np.int64, np.int64)]
    for step in range(int((high - low).max(initial=-1)) + 1):
        band = low + step
        differ = 2 * ends[np.minimum(band, len(ends) - 1)] * (100 - percent) // (100 + percent)
        used = (band <= high) & (sizes > 0) & (differ > 0)
        # Empty pieces are equal in unrelated sets.  With some pieces to spare,
        # a set with no more empty ones than that can leave them out.  The smallest
        # sets of a band leave about a tenth empty.
        spare = 3 + differ // 6
        pieces = np.where(used, differ + 1 + spare, 0)
        base = np.concatenate([[0], np.cumsum(pieces)])
        chosen = used[owner]
        text, value = owner[chosen], found[chosen]
        place = ((mix(value) >> np.uint64(32)) * pieces[text].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        sketch = np.zeros(base[-1], dtype=np.uint64)
        np.bitwise_xor.at(sketch, base[text] + place, value)
        text = np.repeat(np.arange(len(sizes)), pieces)
        blank = sketch == 0
        left = spare - np.bincount(text[blank], minlength=len(sizes))
        keep = ~blank | (left < 0)[text]
        number = np.arange(len(sketch)) - base[text]
        key = mix(sketch + mix((band[text] << 32 | number).astype(np.uint64)))
        text = text[keep]
        for column, values in zip(made, (text, key[keep], band[text], np.maximum(left, 0)[text])):
            column.append(values)
    return tuple(map(np.concatenate, made))


def parity_bits(found: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed parity bits of all sets and their byte bounds.

    A set has at least four bits for a shingle, a power of two, so that few
    differences cancel out.
    """
    sizes = np.diff(bounds)
    bits = 1 << np.maximum(6, np.ceil(np.log2(np.maximum(4 * sizes, 1))).astype(np.int64))
    base = np.concatenate([[0], np.cumsum(bits)])
    place = (mix(found) & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(np.repeat(base[:-1], sizes) + place, minlength=base[-1]) & 1
    return np.packbits(odd.astype(bool)), base // 8


def fold(row: np.ndarray, size: int) -> np.ndarray:
    """The parity bits in ``size`` bytes: halves fold into the bits of half the length."""
    while len(row) > size:
        row = row[:len(row) // 2] ^ row[len(row) // 2:]
    return row


def differing_bits(one: bytes, other: bytes) -> int:
    """A lower bound of the symmetric difference of two sets, from their parity bits."""
    size = min(len(one), len(other))
    one, other = (fold(np.frombuffer(data, dtype=np.uint64), size // 8) for data in (one, other))
    return int(np.bitwise_count(one ^ other).sum(dtype=np.int64))


def near_sets(asking: np.ndarray, sizes: np.ndarray, bits: list[bytes], percent: int) -> np.ndarray:
    """Which sets of a block may be similar to one another, where one of the two is asking."""
    least = min(map(len, bits))
    table = np.stack([fold(np.frombuffer(data, dtype=np.uint64), least // 8) for data in bits])
    near = np.zeros(len(table), dtype=bool)
    for i in np.flatnonzero(asking):
        differ = np.bitwise_count(table ^ table[i]).sum(axis=1, dtype=np.int64)
        found = differ * (100 + percent) <= (sizes + sizes[i]) * (100 - percent)
        found[i] = False
        if found.any():
            near |= found
            near[i] = True
    return near


def near_hubs(hubs: np.ndarray, reach: np.ndarray, bits: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Links that connect all hubs of a block with sets that may be similar, fewer than there are hubs."""
    lengths = np.array([len(data) for data in bits])
    group = np.arange(len(hubs))
    links = []
    for length in np.unique(lengths):
        # Bits fold to the shorter of two lengths, so each length meets its own and all longer ones.
        rest = np.flatnonzero(lengths >= length)
        table = np.stack([fold(np.frombuffer(bits[i], dtype=np.uint64), length // 8) for i in rest])
        for row in np.flatnonzero(lengths[rest] == length):
            i = rest[row]
            differ = np.bitwise_count(table ^ table[row]).sum(axis=1, dtype=np.int64)
            near = rest[differ * (100 + percent) <= reach[rest] + reach[i]]
            joined, first = np.unique(group[near], return_index=True)
            apart = joined != group[i]
            links += [(hubs[i], hubs[other]) for other in near[first[apart]]]
            if apart.any():
                group[np.isin(group, joined[apart])] = group[i]
    return links


def link_block(sets: np.ndarray, asking: np.ndarray, open_: np.ndarray, shingles: list[np.ndarray],
               percent: int) -> list[tuple[int, int]]:
    """Links that join the asking sets to others; all sets that are not open count as joined."""
    sizes = np.array([len(s) for s in shingles])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    values, flat = np.unique(np.concatenate(shingles), return_inverse=True)
    marked = np.zeros(len(values), dtype=bool)
    group = np.where(open_, np.arange(len(sets)), -1)
    links = []
    for i in np.flatnonzero(asking):
        own = flat[starts[i]:starts[i] + sizes[i]]
        marked[own] = True
        both = np.add.reduceat(marked[flat], starts, dtype=np.int64)
        marked[own] = False
        linked = 100 * both >= percent * (sizes + sizes[i] - both)
        for other in np.unique(group[linked & (group != group[i])]):
            links.append((sets[i], sets[np.flatnonzero(linked & (group == other))[0]]))
            group[group == other] = group[i]
    return links


def similar_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the group's smallest id) of each row."""
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def describe(block: TextBlock) -> pa.RecordBatch:
        found, bounds = shingle_sets(block, words)
        packed, ends = parity_bits(found, bounds)
        bits = pa.array([packed[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())
        return pa.record_batch({"id": block.rows["id"], "size": np.diff(bounds),
                                "set": set_names(found, bounds), "bits": bits})

    def sketch(block: TextBlock) -> pa.RecordBatch:
        found, bounds = shingle_sets(block, words)
        text, key, band, spare = sketch_pieces(found, bounds, percent)
        return pa.record_batch({"piece": key.view(np.int64), "set": set_names(found, bounds)[text],
                                "band": band.astype(np.int32), "spare": spare.astype(np.int32)})

    def spell(block: TextBlock) -> pa.RecordBatch:
        found, bounds = shingle_sets(block, words)
        lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(found.view(np.int64)))
        same = pa.array(set_names(found, bounds) == block.rows["set"].to_numpy())
        return pa.record_batch({"set": block.rows["set"], "cluster": block.rows["cluster"],
                                "pieces": block.rows["pieces"], "bits": block.rows["bits"], "shingles": lists}).filter(same)

    described = stored(map_texts(texts, "text", describe, "id long, size long, set long, bits binary"))
    sets = described.drop("bits")
    pieces = map_texts(texts.where("id is not null").select("text"), "text", sketch, "piece long, set long, band int, spare int")
    same = Window.partitionBy("piece")
    shared = (pieces.withColumns({"least": F.min("set").over(same), "most": F.max("set").over(same), "rows": F.count("set").over(same)})
              .where("least < most").select("piece", "set", "band", "spare", "rows").distinct())
    # Pieces that many sets hold come from common passages, so these are the ones to spare.
    common = Window.partitionBy("set", "band").orderBy(F.desc("rows"), "piece")
    shared = stored(shared.withColumn("place", F.row_number().over(common)).where("place > spare").select("piece", "set"))
    # One row stands for all rows with its set.
    meeting = stored(described.where("id is not null").join(shared.groupBy("set").agg(F.count(F.lit(1)).alias("pieces")), "set")
                     .groupBy("set").agg(*[F.min(c).alias(c) for c in ("id", "size", "pieces", "bits")]))
    members = meeting.drop("size").join(_clusters(shared, meeting, percent), "set")
    spelled = stored(map_texts(texts.join(members, "id"), "text", spell,
                               "set long, cluster long, pieces long, bits binary, shingles array<long>").dropDuplicates(["set"]))

    # Most sets of a cluster are copies of one text, which shares most pieces.
    center = spelled.groupBy("cluster").agg(F.max_by("set", F.struct("pieces", "set")).alias("set"))
    center = spelled.join(center, ["cluster", "set"]).select(
        "cluster", F.col("set").alias("center"), F.col("shingles").alias("center_shingles"))
    both = F.size(F.array_intersect("shingles", "center_shingles"))
    linked = 100 * both >= percent * (F.size("shingles") + F.size("center_shingles") - both)
    judged = stored(spelled.join(center, "cluster").select(
        "set", "cluster", "center", F.size("shingles").alias("size"), (~linked).alias("open")))
    near = judged.where(~F.col("open")).select("set", "center")
    links = near.unionAll(_link_rest(judged, spelled, percent))
    found = connected_components(links).select(F.col("node").alias("set"), "component")

    grouped = stored(sets.join(found, "set", "left").withColumn("component", F.coalesce("component", "set")))
    least = grouped.where("size > 0").groupBy("component").agg(F.min("id").alias("component_id"))
    blank = grouped.where("size = 0").select("id", "size", F.col("id").alias("component_id"))
    return (grouped.where("size > 0").join(least, "component")
            .select("id", "size", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))
            .unionAll(blank).toDF("doc_id", "n_shingles", "component_id"))


def keep_one_per_group(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows whose id is the smallest of its group, with all their columns.

    Rows without an id stay, and so do texts without words.  Rows that share an
    id stay or go together.
    """
    groups = similar_groups(documents, id_column, text_column, words, percent)
    dropped = (groups.where("doc_id is not null").groupBy("doc_id")
               .agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("first"))
               .where("not first").select(F.col("doc_id").alias(id_column)))
    return documents.join(dropped, id_column, "left_anti").select(*documents.columns)


def _clusters(shared: DataFrame, meeting: DataFrame, percent: int) -> DataFrame:
    """``set`` and ``cluster`` of the sets that may have a similar one, which is then in the same cluster."""
    @F.pandas_udf("long")
    def apart(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([differing_bits(a, b) for a, b in zip(one, other)], dtype="int64")

    def reach(size: str, distance: Column) -> Column:
        # Similar sets a and b differ in at most (size a + size b) * (100 - percent) / (100 + percent) shingles.
        return F.col(size) * (100 - percent) + distance * (100 + percent)

    # Distances add up only between bits of one length.
    known = shared.join(meeting.select("set", F.octet_length("bits").alias("length")), "set")
    least = known.groupBy("piece", "length").agg(F.min("set").alias("hub"))
    chosen = (known.join(least, ["piece", "length"]).groupBy("set", "hub").agg(F.count(F.lit(1)).alias("common"))
              .groupBy("set").agg(F.max_by("hub", F.struct("common", "hub")).alias("hub")))
    hubs = meeting.select(F.col("set").alias("hub"), F.col("size").alias("hub_size"), F.col("bits").alias("hub_bits"))
    # Variants of one text are often too far apart to be similar, but would meet in as many pairs.
    close = F.col("distance") * 4 <= F.col("size") + F.col("hub_size")
    around = stored(meeting.join(chosen, "set").join(hubs, "hub").withColumn("distance", apart("bits", "hub_bits"))
                    .select("set", F.when(close, F.col("hub")).otherwise(F.col("set")).alias("hub"),
                            F.octet_length(F.when(close, F.col("hub_bits")).otherwise(F.col("bits"))).alias("bytes"),
                            reach("size", F.when(close, F.col("distance")).otherwise(0)).alias("reach")))
    # A hub may itself have gathered around another one; its own bits still mark the place.
    reaching = around.groupBy("hub").agg(F.max("reach").alias("reach")).join(hubs, "hub")
    met = _meetings(shared.join(around, "set").select("piece", "hub", "bytes").distinct())
    near = _near_pairs(met, reaching, apart, percent).unionAll(_near_in_blocks(met, reaching, percent))
    # Hub names and set names are nodes of one graph: a set hangs on its hub.
    found = connected_components(near.unionAll(around.where("set != hub").select("hub", "set")))
    return found.select(F.col("node").alias("set"), F.col("component").alias("cluster"))


def _meetings(met: DataFrame) -> DataFrame:
    """``piece`` and ``hub`` where several hubs meet, with the number of ``hubs`` and of ``blocks`` that hold them."""
    held = met.groupBy("piece").agg(F.count(F.lit(1)).alias("hubs"), F.ceil(F.sum("bytes") / BLOCK_BYTES).alias("blocks"))
    return stored(met.drop("bytes").join(held.where("hubs > 1"), "piece"))


def _pairs(met: DataFrame) -> DataFrame:
    """Pairs of hubs that meet in a piece with few hubs, at most FEW_HUBS / 2 rows for each hub in it."""
    few = met.where(F.col("hubs") <= FEW_HUBS).select("piece", "hub")
    return few.join(few.withColumnRenamed("hub", "other"), "piece").where("hub < other").select("hub", "other")


def _near_pairs(met: DataFrame, reaching: DataFrame, apart: Callable[..., Column], percent: int) -> DataFrame:
    """Pairs of hubs with sets that may be similar, from pieces with few hubs."""
    one = reaching.select("hub", "reach", "hub_bits")
    other = reaching.select(F.col("hub").alias("other"), F.col("reach").alias("other_reach"), F.col("hub_bits").alias("other_bits"))
    return (stored(_pairs(met).distinct()).join(one, "hub").join(other, "other")
            .where(apart("hub_bits", "other_bits") * (100 + percent) <= F.col("reach") + F.col("other_reach"))
            .select("hub", "other"))


def _near_in_blocks(met: DataFrame, reaching: DataFrame, percent: int) -> DataFrame:
    """Links between the hubs with sets that may be similar, from pieces with many hubs."""
    def link(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(near_hubs(group["hub"].to_numpy(), group["reach"].to_numpy(), list(group["hub_bits"]), percent),
                            columns=["hub", "other"], dtype="int64")

    own, each = F.pmod(F.xxhash64("hub"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return (met.where(F.col("hubs") > FEW_HUBS).select("piece", "hub", own.alias("own"), each.alias("each"))
            .select("piece", "hub", F.least("own", "each").alias("row"), F.greatest("own", "each").alias("column"))
            .join(reaching.select("hub", "reach", "hub_bits"), "hub")
            .groupBy("piece", "row", "column").applyInPandas(link, "hub long, other long"))


def _link_rest(judged: DataFrame, spelled: DataFrame, percent: int) -> DataFrame:
    """Compare the open sets of each cluster with all its sets of similar size, by bits, then by shingles."""
    def find(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("asking", ascending=False).drop_duplicates("set")
        near = near_sets(group["asking"].to_numpy(), group["size"].to_numpy(), list(group["bits"]), percent)
        return group.loc[near, ["set"]]

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("asking", ascending=False).drop_duplicates("set")
        return pd.DataFrame(link_block(group["set"].to_numpy(), group["asking"].to_numpy(), group["open"].to_numpy(),
                                       list(group["shingles"]), percent), columns=["set", "center"])

    block = ["cluster", "band", "row", "column"]
    near = stored(_blocks(judged, spelled.select("set", "bits"), percent).groupBy(*block)
                  .applyInPandas(find, "set long").distinct())
    return (_blocks(judged.join(near, "set", "left_semi"), spelled.select("set", "shingles"), percent).groupBy(*block)
            .applyInPandas(link, "set long, center long"))


def _blocks(judged: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Deal the sets of each cluster, with their ``sketches``, to blocks in which all that must meet do."""
    # Sizes of similar sets lie in the same band or in adjacent ones.
    home = F.floor(F.log("size") / math.log(1.001 * 100 / percent)).cast("int")
    placed = (judged.select("set", "cluster", "size", "open", home.alias("home"))
              .withColumn("band", F.explode(F.array(F.col("home") - 1, F.col("home"), F.col("home") + 1)))
              .withColumn("asking", F.expr("open and band = home")))
    blocks = placed.groupBy("cluster", "band").agg(
        F.count(F.lit(1)).alias("sets"), F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("all_blocks"),
        F.ceil(F.sum(F.when(F.col("asking"), F.col("size")).otherwise(0)) / BLOCK_SHINGLES).alias("asking_blocks")
    ).where("asking_blocks > 0 and sets > 1")

    def cells(row, column, asking):
        return F.struct(row.cast("int").alias("row"), column.cast("int").alias("column"), asking.alias("asking"))

    def each(count):
        return F.sequence(F.lit(0), F.col(count).cast("int") - 1)

    own = lambda count: F.pmod(F.xxhash64("set"), F.col(count))
    # Rows of the grid are blocks of asking sets, columns are blocks of all sets.
    as_any = F.transform(each("asking_blocks"), lambda i: cells(i, own("all_blocks"), F.lit(False)))
    as_asking = F.transform(each("all_blocks"), lambda i: cells(own("asking_blocks"), i, F.lit(True)))
    places = F.when(F.col("asking"), F.array_union(as_any, as_asking)).otherwise(as_any)
    return (placed.join(blocks, ["cluster", "band"])
            .select("set", "cluster", "band", "size", "open", places.alias("places")).join(sketches, "set")
            .select("cluster", "band", "set", "size", "open", *sketches.columns[1:], F.explode("places").alias("place"))
            .select("cluster", "band", "place.*", "set", "size", "open", *sketches.columns[1:]))
