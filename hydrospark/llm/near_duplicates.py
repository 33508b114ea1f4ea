"""Near-duplicate documents by SuperMinHash signatures, banding and exact verification.

Documents are sets of word shingles. SuperMinHash gives every shingle one
pseudo-random order of the signature's slots, so that its ranks in them are
all different; signatures vary less than with independent hashes, and slots
stop changing after a few ranks. Documents that agree in a band of slots are
compared on their full sets, and links are grouped by union-find.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrospark.llm import words
from hydrospark.llm.components import components
from hydrospark.llm.storage import stored

SLOTS = 512
#: Two documents at similarity 0.8 share one of 64 bands of eight slots with probability 0.99999, at 0.4 with 0.04.
BANDS, ROWS = 64, 8
#: Slots kept as one byte each, eight to a long, to estimate a similarity before reading full sets.
BYTES = 128
NEIGHBOURS = 4
#: Shingles in more of the compared texts than this count as common ones.
COMMON = 50
FILTER_SIZE = 1 << 21
U64 = np.uint64


def super_minhash(elements: np.ndarray, owner: np.ndarray, owners: int, slots: int = SLOTS) -> np.ndarray:
    """Signatures (owners x slots) of sets given as flat elements with their owner.

    An element's k-th rank is k plus a random fraction and goes to slot
    (start + k * step) modulo slots, with an odd step: a permutation of the
    slots. Once all slots of an owner are below rank k, later ranks can't lower
    them and its elements are done.
    """
    signature = np.full(owners * slots, np.iinfo(np.uint64).max, U64)
    start = words.mix(elements + U64(0x1F83D9ABFB41BD6B))
    step = (start >> U64(32)) | U64(1)
    active = np.unique(owner)
    for rank in range(slots):
        slot = ((start + U64(rank) * step) & U64(slots - 1)).astype(np.int64)
        value = (U64(rank) << U64(32)) | (words.mix(elements + U64((rank + 1) * 0x9E3779B97F4A7C15 % 2**64)) >> U64(32))
        np.minimum.at(signature, owner * slots + slot, value)
        active = active[signature.reshape(owners, slots)[active].max(1) >= U64(rank + 1) << U64(32)]
        if not len(active):
            break
        going = np.zeros(owners, bool)
        going[active] = True
        going = going[owner]
        if not going.all():
            elements, owner, start, step = elements[going], owner[going], start[going], step[going]
    return signature.reshape(owners, slots)


def _sketches(shingle: int, texts: pa.Array) -> pa.Array:
    def measure(data: np.ndarray, offsets: np.ndarray) -> list:
        owners = len(offsets) - 1
        owner, codes = words.Words(words.LOWER[data], offsets).shingles(shingle)
        counts = np.bincount(owner, minlength=owners)
        first = np.concatenate([[0], np.cumsum(counts)])
        signature = super_minhash(codes, owner, owners)
        bands = np.zeros((owners, BANDS), U64)
        for row in range(ROWS):
            bands = words.mix(bands * U64(31) + signature[:, row : BANDS * ROWS : ROWS])
        bands = words.mix(bands + np.arange(BANDS, dtype=U64))  # bands don't meet each other
        slots = (words.mix(signature[:, :: SLOTS // BYTES]) >> U64(56)).astype(np.uint8)
        filled = counts > 0
        return [
            counts,
            words.sums(codes, first).view(np.int64),
            words.sums(words.mix(codes), first).view(np.int64),
            words.lists(bands[filled].view(np.int64).ravel(), filled * BANDS, pa.int64()),
            words.lists(slots.view(np.int64).ravel(), np.full(owners, BYTES // 8), pa.int64()),
        ]

    return words.by_piece(texts, measure, ["n_shingles", "set_1", "set_2", "bands", "slots"], [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())], most=2000)


def _sets(shingle: int, texts: pa.Array) -> pa.Array:
    def measure(data: np.ndarray, offsets: np.ndarray) -> list:
        owner, codes = words.Words(words.LOWER[data], offsets).shingles(shingle)
        return [words.lists(codes.view(np.int64), np.bincount(owner, minlength=len(offsets) - 1), pa.int64())]

    return words.by_piece(texts, measure, ["codes"], [pa.list_(pa.int64())])


def _plausible(a: str, b: str, percent: int) -> Column:
    """Whether two rows of slots agree about as much as those of similar sets do.

    The bound lies five standard deviations below the expected agreement.
    """
    share = percent / 100
    least = BYTES * (share - 5 * (share * (1 - share) / BYTES) ** 0.5)
    different = F.lit(0)
    for k in range(BYTES // 8):
        bits = F.col(a)[k].bitwiseXOR(F.col(b)[k])
        for shift in (4, 2, 1):  # gather each byte's bits in its lowest one
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        different += F.bit_count(bits.bitwiseAND(F.lit(0x0101010101010101)))
    return different <= int(BYTES - least)


def _near(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of docs whose key may be wanted, so that few other texts are shuffled to the join that decides.

    The keys' hashes modulo FILTER_SIZE go to every task: at most so many numbers, whatever the size of the corpus.
    """
    flag = F.pmod(F.xxhash64("_id"), F.lit(FILTER_SIZE)).alias("_flag")
    flags = wanted.select(flag).distinct()
    return docs.select("*", flag).join(F.broadcast(flags), "_flag", "left_semi").drop("_flag")


def _shingle_sets(wanted: DataFrame, docs: DataFrame, shingle: int) -> DataFrame:
    """The full shingle sets (codes) of the texts whose _id is wanted."""
    sets = F.arrow_udf(lambda texts: _sets(shingle, texts), "codes array<long>")
    wanted = stored(wanted.distinct(), "candidates")
    full = _near(docs, wanted).join(wanted, "_id", "left_semi").select("_id", sets(F.col("_text")).codes.alias("codes"))
    return stored(full, "shingle-sets")


def _verified(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    left, right = (full.select(F.col("_id").alias(k), F.col("codes").alias(f"codes_{k}")) for k in "ab")
    both = pairs.join(right, "b").join(left, "a")
    common = F.size(F.array_intersect("codes_a", "codes_b"))
    union = F.size("codes_a") + F.size("codes_b") - common
    return both.where(100 * common >= percent * union).select("a", "b")


def _placed(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of all buckets with their component so far."""
    return buckets.select("code", "_id").join(groups, F.col("_id") == F.col("node"), "left").select("code", "_id", F.coalesce("component", "_id").alias("component"))


def _unsettled(placed: DataFrame) -> DataFrame:
    """Members of buckets too large for their neighbours to be everyone, where several groups remain.

    main: whether a member belongs to the largest group of its bucket.
    """
    parts = placed.groupBy("code", "component").agg(F.count("*").alias("n"))
    mixed = parts.groupBy("code").agg(F.sum("n").alias("n"), F.count("*").alias("parts"), F.max(F.struct("n", "component"))["component"].alias("largest"))
    mixed = mixed.where((F.col("parts") > 1) & (F.col("n") > NEIGHBOURS + 2)).select("code", "largest")
    return placed.join(mixed, "code").select("code", "_id", "component", (F.col("component") == F.col("largest")).alias("main"))


def _decisive(members: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different groups that settle which groups of the buckets belong together.

    Similar texts that share a rare shingle share one among their first ones,
    rarest first, and meet there. Others share common shingles only. Of two such
    texts, let x have fewer rare shingles, and let y have the fewest of all texts
    with the same common shingles as x: then y is similar to both. So it is
    enough that every member meets each such y of its bucket.
    """
    shingles = stored(full.select("_id", F.explode("codes").alias("shingle")).distinct(), "shingles")
    shared = shingles.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    # Sets that differ in d shingles differ in at most d of these bits: whether an even or odd number of shingles falls on each.
    odd = [F.coalesce(F.bit_xor(F.expr(f"IF(shingle & 7 = {k}, shiftleft(1L, CAST(shiftrightunsigned(shingle, 3) & 63 AS INT)), 0L)")), F.lit(0)) for k in range(8)]
    common, hashed = F.col("texts") > COMMON, lambda seed: F.bit_xor(F.when(F.col("texts") > COMMON, F.xxhash64("shingle", F.lit(seed))))
    made = shingles.join(shared, "shingle", "left").groupBy("_id").agg(
        F.count("*").alias("n"),
        F.count_if(common).alias("common"),
        F.count_if(F.col("texts").isNull()).alias("single"),
        hashed(1).alias("common_1"),
        hashed(2).alias("common_2"),
        F.array_sort(F.collect_list(F.when(~common, F.struct("texts", "shingle")))).alias("rare"),
        F.struct(*[bits.alias(f"b{k}") for k, bits in enumerate(odd)]).alias("odd"),
    )
    made = stored(made.join(members.select("_id", "component").distinct(), "_id"), "shingle-counts")

    first = F.floor(F.col("n") * (100 - percent) / 100).cast("int") + 1 - F.col("single").cast("int")
    rare = made.where(first > 0).select("_id", "component", "n", F.explode(F.slice("rare", F.lit(1), first)["shingle"]).alias("shingle"))
    left, right = (rare.select("shingle", *[F.col(c).alias(f"{c}_{k}") for c in ("_id", "component", "n")]) for k in "ab")
    alike = (F.col("_id_a") < F.col("_id_b")) & (F.col("component_a") != F.col("component_b")) & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    by_rare = left.join(right, "shingle").where(alike).select(F.col("_id_a").alias("a"), F.col("_id_b").alias("b"))

    counted = members.join(made.select("_id", "common", (F.col("n") - F.col("common")).alias("own"), "common_1", "common_2", "odd"), "_id")
    light = counted.where(2 * percent * F.col("own") <= (100 - percent) * F.col("common"))
    fewest = light.groupBy("code", "common_1", "common_2").agg(F.min(F.struct("own", "_id", "component", "common", "main", "odd")).alias("y"))
    # Members of the largest group need not meet each other.
    sides = F.when(F.col("y.main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    fewest = fewest.select("code", "y", F.explode(sides).alias("main"))
    fits = percent * (F.col("own") + F.col("y.own")) <= (100 - percent) * F.least("common", "y.common")
    differ = sum((F.bit_count(F.col(f"odd.b{k}").bitwiseXOR(F.col(f"y.odd.b{k}"))) for k in range(8)), F.lit(0))
    fits &= (100 + percent) * differ <= (100 - percent) * (F.col("own") + F.col("common") + F.col("y.own") + F.col("y.common"))
    by_common = counted.join(fewest, ["code", "main"]).where((F.col("component") != F.col("y.component")) & fits)
    return by_rare.union(by_common.select(F.least("_id", "y._id"), F.greatest("_id", "y._id"))).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of percent/100 or more.

    Words are runs without ASCII white space, A-Z in lower case. Returns one row
    per row of docs: the key, n_shingles, component_id (the smallest key it can
    reach over links) and kept (it is that one). Equal sets count as linked;
    texts that are NULL or without words are linked with nothing. Keys must be
    integers; of rows that repeat a key, all get the same component, so drop
    repeated rows before if one is to stay. Other columns are ignored.

    Copies are reduced to one representative before banding. In each band's
    bucket, members are compared with a leader and, where several groups remain,
    with another random one and NEIGHBOURS random members on either side. Small
    buckets are so compared in full. Where a large one still holds several groups,
    its members are joined on their shingles, so that groups with any similar
    texts between them are found to be one.
    """
    docs = docs.select(F.col(key).cast("long").alias("_id"), F.col(text).cast("binary").alias("_text"))
    sketch = F.arrow_udf(lambda texts: _sketches(shingle, texts), "n_shingles long, set_1 long, set_2 long, bands array<long>, slots array<long>")
    rows = stored(docs.select("_id", sketch("_text").alias("s")).select("_id", "s.*"), "sketches")
    same = ["n_shingles", "set_1", "set_2"]
    classes = rows.where("n_shingles > 0").groupBy(*same).agg(F.min("_id").alias("rep"))
    member = stored(rows.select("_id", *same).join(classes, same, "left").select("_id", "n_shingles", "rep"), "classes")
    chosen = rows.join(member.where("_id = rep").select("_id").distinct(), "_id", "left_semi").dropDuplicates(["_id"])
    reps = stored(chosen.select("_id", "n_shingles", "slots"), "representatives")

    banded = rows.join(reps.select("_id"), "_id", "left_semi").select("_id", F.explode("bands").alias("code"))
    leaders = banded.groupBy("code").agg(F.min("_id").alias("leader"), F.max("_id").alias("last")).where("leader < last").drop("last")
    buckets = stored(banded.join(leaders, "code"), "buckets")
    tried = stored(buckets.where("_id != leader").select(F.col("leader").alias("a"), F.col("_id").alias("b")).distinct(), "pairs")
    slots = lambda k: reps.select(F.col("_id").alias(k), F.col("slots").alias(f"slots_{k}"))
    likely = lambda pairs: stored(pairs.join(slots("b"), "b").join(slots("a"), "a").where(_plausible("slots_a", "slots_b", percent)).select("a", "b"), "pairs")
    ends = lambda pairs: pairs.select(F.col("a").alias("_id")).union(pairs.select("b"))
    verified = lambda pairs: stored(_verified(pairs, _shingle_sets(ends(pairs), docs, shingle), percent), "links")
    links = verified(likely(tried))
    groups = components(links)

    # Where a bucket still holds several groups, members also meet the first and the next ones in a random order.
    placed = _placed(buckets, groups)
    mixed = placed.groupBy("code").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("code")
    order = Window.partitionBy("code").orderBy(F.xxhash64("_id", "code"), "_id")
    member_of = F.struct("_id", "component")
    others = F.array(F.first(member_of).over(order), *[F.lead(member_of, k).over(order) for k in range(1, NEIGHBOURS + 1)])
    met = placed.join(mixed, "code").select("_id", "component", others.alias("others"))
    met = met.select("_id", F.explode(F.filter("others", lambda x: x["component"] != F.col("component"))["_id"]).alias("x"))
    met = met.select(F.least("_id", "x").alias("a"), F.greatest("_id", "x").alias("b")).distinct()
    rest = stored(met.join(tried, ["a", "b"], "left_anti"), "pairs")
    more = verified(likely(rest))
    if not more.isEmpty():
        links = links.union(more)
        groups = components(links)

    unsettled = stored(_unsettled(_placed(buckets, groups)), "unsettled")
    if not unsettled.isEmpty():
        full = _shingle_sets(unsettled.select("_id"), docs, shingle)
        last = stored(_verified(likely(_decisive(unsettled, full, percent)), full, percent), "links")
        if not last.isEmpty():
            groups = components(links.union(last))
    found = member.join(groups, F.col("rep") == F.col("node"), "left")
    component = F.coalesce("component", "rep", "_id")
    return found.select(F.col("_id").alias(key), "n_shingles", component.alias("component_id"), (F.col("_id") == component).alias("kept"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents over shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle=4)
