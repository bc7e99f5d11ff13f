"""Documents that share most of their word shingles: an exact Jaccard self-join.

Two sets with a Jaccard similarity of 0.8 or more share a token within the
first fifth of each, whatever the common order of tokens, and with prefixes
longer by ``k`` tokens they share ``k + 1``.  Tokens are ordered by frequency
class, rare ones first, and indexed in two ways:

* a rare token of the extended prefix is a key by itself, and similar sets
  must meet under many of these, which rules out most sets that only have a
  passage in common;
* where the prefix reaches frequent tokens, single ones would bring unrelated
  documents together.  The prefix is extended until similar sets must share
  ``g + 1`` frequent tokens in it.  With the tokens dealt by hash into ``g``
  groups, two of these fall into one group, so pairs within groups are the
  keys.  As ``g`` grows with the set, a set has about as many keys as tokens in
  its prefix.

Sets that meet often enough are verified on their full shingle sets.  First each
set is held against one partner only; that links large groups of copies without
comparing all their pairs.  Sets with a common partner form a family, and small
families that meet are put together.  Then families that meet are compared in blocks, by one matrix product for each two
blocks, so no link between components is missed and no row is made for a pair
that meets under many keys or turns out too different.

A set is known by a 64-bit digest, so exact copies are one set from the start.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.storage import written
from quarry.llm.words import WHITE_SPACE, WordSplitter, mix, shingles, slices
from quarry.sources.tables import read_table

SHINGLE_WORDS = 5
#: Similarity in hundredths.
SIMILARITY = 80
#: Prefixes are longer than necessary by one token in so many of the set.
EXTENSION = 10
#: Sets, and shingles in them, on either side of one comparison.
BLOCK_SETS = 1000
BLOCK_SHINGLES = 2_000_000
#: Shingles that one matrix product covers.
PRODUCT_SHINGLES = 4096
#: Token frequencies are counted in this many hashed cells, in slices that are summed separately.
CELL_BITS = 22
SLICE_CELLS = 4096


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Batches with the sorted shingle set of each of their texts."""
    split = WordSplitter(WHITE_SPACE, lower=True)
    for batch in slices(batches):
        words = split(batch.column("text"))
        every = shingles(words.hashes, SHINGLE_WORDS)
        sets = []
        for begin, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if end - begin >= SHINGLE_WORDS:
                sets.append(np.unique(every[begin:end - SHINGLE_WORDS + 1]))
            else:  # fewer words are one shingle
                sets.append(shingles(words.hashes[begin:end], end - begin)[:end > begin])
        yield batch, sets


def _digest(tokens: np.ndarray) -> int | None:
    total = mix(tokens).sum(keepdims=True) + np.uint64(len(tokens))
    return int(mix(total).view(np.int64)[0]) if len(tokens) else None


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, sets in _sets(batches):
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([_digest(s) for s in sets], pa.int64())], ["doc_id", "n_shingles", "digest"])


def _cell_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << CELL_BITS, dtype=np.uint32)
    for _, sets in _sets(batches):
        if sets:
            cells = (np.concatenate(sets) >> np.uint64(64 - CELL_BITS)).astype(np.int64)
            counts += np.bincount(cells, minlength=len(counts)).astype(np.uint32)
    if counts.any():
        parts = [part.tobytes() for part in counts.reshape(-1, SLICE_CELLS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())],
                                         ["slice", "counts"])


def frequency_classes(docs: DataFrame, shingles: int) -> np.ndarray:
    """The frequency class of each hashed cell of shingles: 0 is rare, each further class twice as frequent.

    All documents are counted; their sets have ``shingles`` members in all.  Classes are found where
    the counts are summed, so that one byte a cell reaches the driver.
    """
    usual = 32 + 2 * shingles / (1 << CELL_BITS)

    def classified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds up the counts of each slice as they stream in."""
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("slice").to_pylist(), batch.column("counts")):
                counts = np.frombuffer(counts.as_buffer(), dtype=np.uint32)
                total[part] = total[part] + counts if part in total else counts.astype(np.uint64)
        found = [np.ceil(np.log2(np.maximum(counts / usual, 1))).astype(np.uint8).tobytes() for counts in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(found, pa.binary())],
                                         ["slice", "classes"])

    parts = docs.select("text").mapInArrow(_cell_counts, "slice int, counts binary").repartition("slice").mapInArrow(
        classified, "slice int, classes binary")
    classes = np.zeros(((1 << CELL_BITS) // SLICE_CELLS, SLICE_CELLS), dtype=np.uint8)
    for part in parts.collect():
        classes[part.slice] = np.frombuffer(part.classes, dtype=np.uint8)
    return classes.ravel()


def index_keys(tokens: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a sorted shingle set, and how many of them similar sets share.

    A similar set shares a key marked 0, or at least as many of the other keys
    as these are marked with.  Sets of under four shingles are only similar to
    equal ones and have no keys.
    """
    size = len(tokens)
    shared = -(-size * SIMILARITY // 100)  # at least so many with any similar set
    if shared == size == size * 100 // SIMILARITY:
        return tokens[:0], np.zeros(0, dtype=np.int32)
    own = classes[(tokens >> np.uint64(64 - classes.size.bit_length() + 1)).astype(np.int64)]
    rare = tokens[own == 0]
    prefix = size - shared + 1
    extended = prefix + size // EXTENSION
    # The smallest similar set has ``shared`` tokens; frequent tokens of the prefix may be among those in common.
    needed = max(1, 1 + shared // EXTENSION - max(0, extended - len(rare)))
    single = rare[:extended]
    keys = [single]
    if len(rare) < prefix:
        order = np.argsort(own, kind="stable")[len(rare):]
        # The groups depend on the larger set of a pair, which may have a quarter more tokens.
        for level in {size.bit_length(), (size * 100 // SIMILARITY).bit_length()}:
            groups = 1 << max(level - 4, 0)
            frequent = tokens[order[:size - shared + groups + 1 - len(rare)]]
            group = mix(frequent + np.uint64(level)) % np.uint64(groups)
            by_group = np.argsort(group, kind="stable")
            frequent, group = frequent[by_group], group[by_group]
            for step in range(1, len(frequent)):
                together = np.flatnonzero(group[step:] == group[:-step])
                if not len(together):
                    break
                keys.append(mix(mix(frequent[together]) * np.uint64(3) + frequent[together + step] + np.uint64(level)))
    keys = np.concatenate(keys)
    return keys, np.where(np.arange(len(keys)) < len(single), needed, 0).astype(np.int32)


def _verified(partners: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows ``a, b`` of ``partners`` whose full shingle sets are similar.

    A set ``a`` travels once to each block of the sets ``b`` held against it.
    """

    def verify(pairs: pa.Table, sets: pa.Table) -> pa.Table:
        tokens = {digest: np.frombuffer(own.as_buffer(), dtype=np.uint64)
                  for digest, own in zip(sets.column("digest").to_pylist(), sets.column("tokens"))}
        keep = []
        for a, b in zip(pairs.column("a").to_pylist(), pairs.column("b").to_pylist()):
            left, right = tokens[a], tokens[b]
            at = np.minimum(np.searchsorted(left, right), len(left) - 1)
            both = int(np.count_nonzero(left[at] == right))
            keep.append(100 * both >= SIMILARITY * (len(left) + len(right) - both))
        return pairs.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    blocks = partners.groupBy("a").agg(_blocks(F.count("*"), F.sum("size")).alias("blocks"))
    placed = partners.join(blocks, "a").select("a", "b", F.pmod(F.xxhash64("b"), "blocks").alias("block"))
    group = F.col("a").alias("of"), F.col("block").alias("part")
    members = placed.select(*group, F.col("b").alias("digest")).union(placed.select(*group, "a").distinct())
    return placed.groupBy("a", "block").cogroup(members.join(sets, "digest").groupBy("of", "part")).applyInArrow(
        verify, "a bigint, b bigint")


def _blocks(sets, shingles):
    return F.ceil(F.greatest(sets / BLOCK_SETS, shingles / BLOCK_SHINGLES))


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of every set of ``left`` with every set of ``right``."""
    counts = np.zeros((len(left), len(right)), dtype=np.float32)
    known = np.intersect1d(np.concatenate(left), np.concatenate(right))

    def cells(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Shingles known to both sides, as sorted positions in ``known``, and the sets that hold them."""
        tokens = np.concatenate(sets)
        at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
        found = np.flatnonzero(known[at] == tokens)
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[found]
        order = np.argsort(at[found], kind="stable")
        return at[found][order], owner[order]

    if not len(known):
        return counts
    sides = cells(left), cells(right)
    for begin in range(0, len(known), PRODUCT_SHINGLES):
        held = []
        for (at, owner), sets in zip(sides, (left, right)):
            low, high = np.searchsorted(at, [begin, begin + PRODUCT_SHINGLES])
            matrix = np.zeros((len(sets), min(PRODUCT_SHINGLES, len(known) - begin)), dtype=np.float32)
            matrix[owner[low:high], at[low:high] - begin] = 1
            held.append(matrix)
        counts += held[0] @ held[1].T
    return counts


def spanning_links(similar: np.ndarray) -> list[tuple[int, int]]:
    """Cells of a matrix of links, as few as connect all that its links connect."""
    group = np.arange(similar.shape[1])
    links = []
    for row in np.flatnonzero(similar.any(axis=1)):
        linked = np.flatnonzero(similar[row])
        groups, first = np.unique(group[linked], return_index=True)
        links += [(int(row), int(column)) for column in linked[first]]
        if len(groups) > 1:
            group[np.isin(group, groups)] = groups[0]
    return links


def _compare_blocks(table: pa.Table) -> pa.Table:
    """Links between the sets of two blocks, or within one, that are not yet in one component."""
    digest, label = (table.column(c).to_numpy() for c in ("digest", "label"))
    tokens = [np.frombuffer(own.as_buffer(), dtype=np.uint64) for own in table.column("tokens")]
    second = table.column("second").to_numpy()
    if second.all():  # the other block got no set
        return pa.table({"a": digest[:0], "b": digest[:0]})
    left = np.flatnonzero(~second)
    right = np.flatnonzero(second) if second.any() else left
    both = common_counts([tokens[i] for i in left], [tokens[i] for i in right]).astype(np.int64)
    size = np.array([len(t) for t in tokens])
    union = size[left][:, None] + size[right][None, :] - both
    links = spanning_links((100 * both >= SIMILARITY * union) & (label[left][:, None] != label[right][None, :]))
    rows, columns = np.array(links, dtype=np.int64).reshape(-1, 2).T
    return pa.table({"a": digest[left[rows]], "b": digest[right[columns]]})


def _shared(rows: DataFrame, what: str) -> DataFrame:
    """The rows under keys that have more than one ``what``."""
    by_key = Window.partitionBy("key")
    return rows.withColumns({"low": F.min(what).over(by_key), "high": F.max(what).over(by_key)}).where(
        "low != high").drop("low", "high")


def _meet_enough(least_mark: str, most_mark: str):
    """Whether the keys that two sets (or a set and any other) share suffice for a similar pair."""
    return (F.min(least_mark) == 0) | (F.count("*") >= F.max(most_mark))


def _partners(met: DataFrame) -> DataFrame:
    """For each set ``b`` the smaller set ``a`` that it meets most often, among the smallest under each key.

    Each key counts once for the size band of its set and once for the next,
    so that sets of similar size find each other.
    """
    band = F.floor(F.log("size") / math.log(100 / SIMILARITY + 1e-4))
    by_key = Window.partitionBy("key", "band")
    least = met.withColumn("band", F.explode(F.array(band, band + 1))).withColumn(
        "least", F.min(F.struct("size", "digest", "needed")).over(by_key))
    size, other = F.col("size"), F.col("least.size")
    return (least.where((F.col("digest") != F.col("least.digest"))
                        & (size * 100 >= other * SIMILARITY) & (other * 100 >= size * SIMILARITY))
            .withColumn("most", F.greatest("needed", "least.needed"))
            .groupBy(F.col("digest").alias("b"), F.col("least.digest").alias("a"))
            .agg(_meet_enough("needed", "most").alias("enough"), F.count("*").alias("times"),
                 F.max("size").alias("size")).where("enough")
            .groupBy("b").agg(F.max_by("a", F.struct("times", "a")).alias("a"), F.max("size").alias("size")))


def _families(partners: DataFrame) -> DataFrame:
    """``digest, family``: the partner of a set, or that one's partner, or the next one's."""
    above = partners.select(F.col("b").alias("family"), F.col("a").alias("above"))
    found = partners.select(F.col("b").alias("digest"), F.col("a").alias("family"))
    for _ in range(2):
        found = found.join(above, "family", "left").select("digest", F.coalesce("above", "family").alias("family"))
    return found


def _gathered(by_key: DataFrame, members: DataFrame) -> DataFrame:
    """``family, gathered``: small families that share keys, put together until they fill a block.

    Many small families of one text would otherwise be held against each other
    one by one, and every set would travel once for each of the others.  Under
    each key the family with the most keys is the centre; a family goes to its
    most frequent centre, and those of one centre are dealt to as many larger
    families as they fill blocks.
    """
    weights = by_key.groupBy("family").agg(F.count("*").alias("weight"))
    centres = by_key.join(weights, "family").groupBy("key").agg(
        F.max_by("family", F.struct("weight", "family")).alias("centre"))
    chosen = (by_key.join(centres, "key").groupBy("family", "centre").agg(F.count("*").alias("times"))
              .groupBy("family").agg(F.max_by("centre", F.struct("times", "centre")).alias("centre")))
    small = members.groupBy("family").agg(F.count("*").alias("sets"), F.sum("size").alias("shingles")).where(
        _blocks(F.col("sets"), F.col("shingles")) == 1).join(chosen, "family")
    room = small.groupBy("centre").agg(_blocks(F.sum("sets"), F.sum("shingles")).alias("room"))
    return small.join(room, "centre").select(
        "family", F.xxhash64("centre", F.pmod(F.xxhash64("family"), "room")).alias("gathered"))


def _links_between(met: DataFrame, labels: DataFrame, families: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all similar sets which meet and are in different components."""
    placed = (met.join(labels.withColumnRenamed("node", "digest"), "digest", "left")
              .select("key", "digest", "size", "needed", F.coalesce("label", "digest").alias("label")))
    placed = written(_shared(placed, "label"), "open-keys")
    members = placed.select("digest", "size", "label").distinct().join(families, "digest", "left").withColumn(
        "family", F.coalesce("family", "digest"))
    # A large component is a family of its own, which needn't be compared with itself.
    large = members.groupBy("family", "label").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK_SETS).drop("n")
    members = members.join(large.withColumn("own", F.xxhash64("family", "label")), ["family", "label"], "left").select(
        "digest", "size", "label", F.coalesce("own", "family").alias("family"))
    members = written(members, "open-sets")
    by_key = written(placed.select("key", "digest", "needed").join(members.select("digest", "family"), "digest").groupBy(
        "key", "family").agg(F.min("needed").alias("needed")), "family-keys")
    gathered = written(_gathered(by_key, members), "gathered")
    gather = F.coalesce("gathered", "family").alias("family")
    by_key = by_key.join(gathered, "family", "left").groupBy("key", gather).agg(F.min("needed").alias("needed"))
    members = members.join(gathered, "family", "left").select("digest", "size", "label", gather)
    blocks = members.groupBy("family").agg(_blocks(F.count("*"), F.sum("size")).alias("blocks"),
                                           (F.min("label") == F.max("label")).alias("alone"))
    members = written(members.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("digest"), "blocks")),
                      "members")

    other = [F.col(c).alias(f"{c}_b") for c in ("family", "blocks")]
    # Families share all the keys that two of their sets share, each with the least mark of any set that has it.
    both = by_key.join(by_key.select("key", other[0], F.col("needed").alias("needed_b")), "key").where("family < family_b")
    least = F.greatest(F.min("needed"), F.min("needed_b"))
    meet = (both.groupBy("family", "family_b").agg(
        ((F.min(F.least("needed", "needed_b")) == 0) | (F.count("*") >= least)).alias("enough")).where("enough")
        .select("family", "family_b").union(blocks.where("NOT alone").select("family", "family")))
    squares = (meet.join(blocks.select("family", "blocks"), "family").join(blocks.select(*other), "family_b")
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .withColumn("block_b", F.explode(F.sequence(F.lit(0), F.col("blocks_b") - 1)))
               .where("family != family_b OR block <= block_b").select("family", "family_b", "block", "block_b"))
    squares = written(squares, "squares")  # both sides read it
    square = ["family", "family_b", "block", "block_b"]
    member = members.select("family", "block", "digest", "label")
    sides = squares.join(member, ["family", "block"]).select(*square, "digest", "label", F.lit(False).alias("second"))
    sides = sides.union(
        squares.where("family != family_b OR block != block_b")
        .join(member.withColumnsRenamed({"family": "family_b", "block": "block_b"}), ["family_b", "block_b"])
        .select(*square, "digest", "label", F.lit(True)))
    return sides.join(sets, "digest").groupBy(*square).applyInArrow(_compare_blocks, "a bigint, b bigint")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents link when the Jaccard similarity of their sets of five-word
    shingles is at least 0.8; ``component_id`` is the smallest ``doc_id``
    reachable by links.  A document without words links with nothing.  Rows
    without ``doc_id`` get no component; repeated rows share theirs.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    profile = written(docs.mapInArrow(_profiles, "doc_id bigint, n_shingles bigint, digest bigint"), "profiles")
    known = docs.where(F.col("doc_id").isNotNull())
    shingles = profile.where("doc_id IS NOT NULL").agg(F.sum("n_shingles")).first()[0] or 0
    classes = spark.sparkContext.broadcast(frequency_classes(known, shingles))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int | None] = set()  # a task indexes equal sets once
        for _, sets in _sets(batches):
            sets = [s for s in sets if (digest := _digest(s)) not in seen and not seen.add(digest)]
            found = [index_keys(s, classes.value) for s in sets]
            sizes = [len(keys) for keys, _ in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([*(keys for keys, _ in found), np.zeros(0, np.uint64)]).view(np.int64)),
                 pa.array(np.repeat(np.array([_digest(s) or 0 for s in sets], dtype=np.int64), sizes)),
                 pa.array(np.repeat(np.array([len(s) for s in sets], dtype=np.int32), sizes)),
                 pa.array(np.concatenate([*(needed for _, needed in found), np.zeros(0, np.int32)]))],
                ["key", "digest", "size", "needed"])

    keys = known.select("text").mapInArrow(keyed, "key bigint, digest bigint, size int, needed int")
    met = written(_shared(keys, "digest").distinct(), "met-keys")
    # Sets that don't meet others often enough are out.
    hopeful = met.groupBy("digest").agg(_meet_enough("needed", "needed").alias("enough")).where("enough")
    met = written(_shared(met.join(hopeful.select("digest"), "digest"), "digest"), "met-often")
    classes_of_copies = profile.where("doc_id IS NOT NULL AND digest IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _sets(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([_digest(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["digest", "tokens"])

    chosen = classes_of_copies.join(met.select("digest").distinct(), "digest", "left_semi").select("doc_id")
    sets = written(known.join(chosen, "doc_id", "left_semi").select("text").mapInArrow(
        tokens, "digest bigint, tokens binary").dropDuplicates(["digest"]), "shingle-sets")

    partners = written(_partners(met), "partners")
    links = written(_verified(partners, sets), "first-links")
    labels = connected_components(links)
    more = _links_between(met, labels, _families(partners), sets)
    # The first components are stars already, which take fewer rounds than their links.
    labels = connected_components(labels.union(more))

    label = F.coalesce("label", "digest")
    placed = classes_of_copies.join(labels.withColumnRenamed("node", "digest"), "digest", "left").select(
        "digest", "doc_id", label.alias("label"))
    least = placed.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    component = placed.join(least, "label").select("digest", "component_id")
    return profile.join(component, "digest", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, that of the smallest ``doc_id``, of each group of near duplicates.

    Rows without ``doc_id`` stay; of rows that repeat a ``doc_id`` all or none stay.
    """
    copies = near_duplicates(docs).where("doc_id != component_id").select(F.col("doc_id").alias("copy")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["copy"], "left_anti")


def ngram_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the size of its shingle set and its group of near duplicates."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
