"""Near-duplicate documents by min-max hashing.

Each document becomes a set of word shingles.  A permutation of all shingles
gives two signature values, the smallest and the largest of the set, so 126
multiplications yield 252 values.  Six values form a band; documents that
share a band are candidates, and a candidate pair counts as a link only after
its full sets have been compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.components import connected_components
from txnrisk.llm.tables import content_key, join_groups, read, stored
from txnrisk.llm.words import WHITE_SPACE, mix, shingle_hashes, words_of

#: Signature values in a band, and groups of permutations.  Each group gives a
#: band of minima and a band of maxima.  At a similarity of 0.8 a pair shares
#: none of the 42 bands with a probability of 3 in a million.
BAND_ROWS = 6
BAND_GROUPS = 21
#: Longs of the parity sketch, see :func:`_may_match`.
PARITY_LONGS = 16

_MULTIPLIERS = np.random.Generator(np.random.PCG64(77)).integers(
    0, 1 << 31, BAND_ROWS * BAND_GROUPS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 5, percent: int = 80, carry: Sequence[str] = ()) -> DataFrame:
    """Group documents whose word shingles agree by at least ``percent`` percent.

    Words are runs of anything but ASCII white space, A-Z lower-cased.  The
    set of a text holds its distinct runs of ``shingle`` words; a shorter text
    is one run.  Texts without words and null texts have an empty set and no
    links.  Two documents are linked if ``100 * common >= percent * all``
    shingles; equal sets always are.

    Returns a row per input row: the id, the ``carry`` columns, ``n_shingles``,
    ``component_id`` (smallest id reachable over links) and ``kept`` (the id
    is that smallest one).  Null ids are ignored as representatives; a group
    of null ids only has a null ``component_id`` and is kept.  Rows that repeat
    an id are kept or dropped alike.

    A band is never expanded into all its pairs.  Members are first compared
    with the band's smallest member.  Members of bands that still hold several
    components, as with pages that share a template and little else, then meet
    only if they agree in one of their rarest shingles.
    """
    sketches = stored(_sketches(docs, id_col, text_col, shingle, carry))
    filled = sketches.where("n_shingles > 0")
    digests = ["low_digest", "high_digest", "n_shingles"]
    sets = stored(filled.groupBy(digests).agg(F.min("row").alias("node"), F.min(id_col).alias("smallest"),
                                              F.count("*").alias("copies")))

    nodes = filled.join(sets.select(F.col("node").alias("row")), "row", "left_semi")
    banded = nodes.select("row", F.explode("bands").alias("band"))
    shared = (banded.groupBy("band").agg(F.min("row").alias("first"), F.count("*").alias("size"))
              .where("size > 1").drop("size"))
    members = stored(banded.join(shared, "band"))
    candidates = stored(filled.join(members.select("row").distinct(), "row", "left_semi")
                        .select("row", "n_shingles", "parity", "shingles"))

    to_first = members.where("row <> first").select(F.col("row").alias("a"),
                                                    F.col("first").alias("b")).distinct()
    brief = candidates.select("row", "n_shingles", "parity")
    to_first = (to_first.join(_side(brief, "a"), "a").join(_side(brief, "b"), "b")
                .where(_may_match(percent)).select("a", "b"))
    links = stored(_confirmed(to_first, candidates, percent))
    groups = connected_components(links)
    mixed = stored(_mixed_bands(members, groups).select("row").distinct())
    rarest = stored(_rarest_shingles(candidates.join(mixed, "row", "left_semi"), percent))
    apart = stored(_confirmed(_pairs_apart(_mixed_bands(rarest, groups), brief, percent), candidates, percent))
    groups = connected_components(groups.toDF("a", "b").union(apart))

    found = stored(sets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    smallest = stored(found.groupBy("component").agg(F.min("smallest").alias("component_id"),
                                                     F.count("*").alias("sets")))
    found = stored(join_groups(found, smallest, ["component"], "sets").select(*digests, "copies", "component_id"))
    empty = sketches.where("n_shingles = 0").withColumn("component_id", F.col(id_col))
    columns = [id_col, *carry, "n_shingles", "component_id"]
    return (join_groups(filled, found, digests, "copies").select(columns)
            .union(empty.select(columns))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def _sketches(docs: DataFrame, id_col: str, text_col: str, shingle: int,
              carry: Sequence[str]) -> DataFrame:
    """A row per document: set size and digests, bands, parity sketch and the set itself."""
    longs = T.ArrayType(T.LongType())
    kept = docs.select(id_col, *carry, F.col(text_col).alias("__text"))
    schema = T.StructType([
        *kept.schema.fields[:-1],
        T.StructField("row", T.LongType()), T.StructField("n_shingles", T.LongType()),
        T.StructField("low_digest", T.LongType()), T.StructField("high_digest", T.LongType()),
        T.StructField("bands", longs), T.StructField("parity", longs),
        T.StructField("shingles", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Unique in this run; fixed once the table is stored.
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for words in words_of(batch.column(batch.num_columns - 1), WHITE_SPACE):
                n = len(words.texts) - 1
                own = [batch.column(k).slice(words.first, n) for k in range(batch.num_columns - 1)]
                values, bounds = shingle_sets(words.hashes(lower=True), words.bounds, shingle)
                yield pa.RecordBatch.from_arrays(
                    [*own, pa.array(np.arange(row, row + n)), *_sketch_columns(values, bounds)],
                    schema.names)
                row += n
    return kept.mapInArrow(run, schema)


def shingle_sets(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of each text, end to end, and the texts' offsets in them."""
    counts = np.diff(bounds)
    shingles = shingle_hashes(words, size)
    parts, sizes = [], np.zeros(len(counts), dtype=np.int64)
    for k in np.flatnonzero(counts):
        low, high = bounds[k], bounds[k + 1]
        if high - low < size:
            # A short text is one run, told apart from longer runs by its length.
            part = shingle_hashes(words[low:high], int(high - low)) + np.uint64(high - low)
        else:
            part = shingles[low:high - size + 1]
            part.sort()
            part = part[np.append(True, part[1:] != part[:-1])]
        parts.append(part)
        sizes[k] = len(part)
    values = np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint64)
    return values, np.append(0, np.cumsum(sizes))


def _sketch_columns(values: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    sizes = np.diff(bounds)
    used = np.flatnonzero(sizes)
    starts = bounds[:-1][used]
    digests = np.zeros((2, len(sizes)), dtype=np.uint64)
    bands = np.zeros((len(sizes), 2 * BAND_GROUPS), dtype=np.uint64)
    parity = np.zeros((len(sizes), PARITY_LONGS), dtype=np.uint64)
    if len(used):
        digests[0, used] = np.add.reduceat(mix(values + np.uint64(1)), starts)
        digests[1, used] = np.add.reduceat(mix(values * _STEP), starts)
        short = (values >> np.uint64(32)).astype(np.uint32)
        low = np.zeros((BAND_GROUPS, len(used)), dtype=np.uint64)
        high = low.copy()
        for k, factor in enumerate(_MULTIPLIERS):
            ranked = short * factor
            for side, pick in ((low, np.minimum), (high, np.maximum)):
                side[k // BAND_ROWS] *= _STEP
                side[k // BAND_ROWS] += pick.reduceat(ranked, starts)
        numbered = np.concatenate([low, high]).T + np.arange(2 * BAND_GROUPS, dtype=np.uint64)
        bands[used] = mix(numbered)
        bits = PARITY_LONGS * 64
        place = np.repeat(np.arange(len(sizes)), sizes) * bits + (values % np.uint64(bits)).astype(np.int64)
        odd = np.bincount(place, minlength=len(sizes) * bits).reshape(len(sizes), bits) & 1
        parity = np.packbits(odd.astype(np.uint8), axis=1).view(np.uint64)

    def lists(table: np.ndarray) -> pa.Array:
        offsets = np.arange(len(table) + 1, dtype=np.int32) * table.shape[1]
        return pa.ListArray.from_arrays(offsets, table.reshape(-1).view(np.int64))
    # 32 bits per shingle: two texts of 1,000 shingles share one by chance in 1 of 4,000 pairs,
    # which matters only to a pair that is one shingle away from the limit.
    kept = pa.ListArray.from_arrays(bounds.astype(np.int32),
                                    (values >> np.uint64(32)).astype(np.uint32).view(np.int32))
    return [pa.array(sizes), pa.array(digests[0].view(np.int64)), pa.array(digests[1].view(np.int64)),
            lists(bands), lists(np.ascontiguousarray(parity)), kept]


def _side(table: DataFrame, name: str) -> DataFrame:
    """``table`` with its row named ``name`` and the other columns marked with it."""
    return table.select(F.col("row").alias(name),
                        *[F.col(c).alias(f"{c}_{name}") for c in table.columns if c != "row"])


def _may_match(percent: int) -> Column:
    """Whether two sets can reach the similarity; never false for a pair that does.

    The parity sketch holds, for 1,024 slots, whether an odd number of the
    set's shingles falls there.  Each slot in which two sketches differ needs
    at least one shingle that only one text has, and a similarity of p percent
    leaves room for ``(100 - p) / (100 + p)`` of both sizes together.
    """
    apart = sum((F.bit_count(F.col("parity_a")[k].bitwiseXOR(F.col("parity_b")[k]))
                 for k in range(PARITY_LONGS)), F.lit(0))
    both = F.col("n_shingles_a") + F.col("n_shingles_b")
    return ((100 * F.least("n_shingles_a", "n_shingles_b")
             >= percent * F.greatest("n_shingles_a", "n_shingles_b"))
            & (apart * (100 + percent) <= both * (100 - percent)))


def _confirmed(pairs: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the similarity."""
    full = candidates.select("row", "n_shingles", "shingles")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (pairs.join(_side(full, "a"), "a").join(_side(full, "b"), "b")
            .where(100 * common >= percent * (F.col("n_shingles_a") + F.col("n_shingles_b") - common))
            .select("a", "b"))


def _mixed_bands(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the bands that hold several components.

    Each comes with its component and the band's most frequent one (``main``).
    """
    placed = (members.join(groups.withColumnRenamed("node", "row"), "row", "left")
              .select("band", "row", F.coalesce("component", "row").alias("component")))
    main = (placed.groupBy("band", "component").count().groupBy("band")
            .agg(F.max(F.struct("count", "component")).alias("main"), F.count("*").alias("parts"))
            .where("parts > 1").select("band", F.col("main.component").alias("main")))
    return placed.join(main, "band")


def _rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(band, row): each set's rarest shingles, so many that no two sets that match share none.

    Sets of n shingles that agree by p percent have at least p percent of n in
    common.  In one order of all shingles, the first that they have in common
    therefore stands among the first ``n - p * n / 100 + 1`` of both.  Rare
    shingles come first, so few sets meet.  Those that only one set has take
    up places and are not returned.
    """
    rows = sets.select("row", "n_shingles", F.explode(F.array_distinct("shingles")).alias("band"))
    counts = stored(rows.groupBy("band").agg(F.count("*").alias("holders")).where("holders > 1"))
    shared = (join_groups(rows, counts, ["band"], "holders").groupBy("row", "n_shingles")
              .agg(F.sort_array(F.collect_list(F.struct("holders", "band"))).alias("shared")))
    places = F.floor(F.col("n_shingles") * (100 - percent) / 100) + 1
    left = (places - F.col("n_shingles") + F.size("shared")).cast("int")
    return (shared.where(left > 0)
            .select("row", F.explode(F.slice("shared", F.lit(1), left)).alias("one"))
            .select(F.col("one.band").alias("band"), "row"))


def _pairs_apart(mixed: DataFrame, brief: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a band, may match, and are in different components.

    In each band only the members outside its main component are compared,
    with all members of other components.
    """
    placed = stored(mixed.join(brief, "row"))
    all_members = _side(placed.drop("main"), "b").withColumnRenamed("band_b", "band")
    outside = _side(placed.where("component <> main"), "a").withColumnRenamed("band_a", "band")
    return (outside.join(all_members, "band")
            .where((F.col("component_a") != F.col("component_b"))
                   & ((F.col("component_b") == F.col("main_a")) | (F.col("a") < F.col("b")))
                   & _may_match(percent))
            .select("a", "b").distinct())


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by runs of two words."""
    return near_duplicates(read(spark, data_dir, "documents"), shingle=2)


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            ) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Documents without words are all kept.  Of rows that agree in id and text,
    or that share the smallest id, one per distinct text stays.
    """
    keyed = docs.withColumn("__key", content_key(id_col, text_col))
    verdicts = near_duplicates(keyed, id_col, text_col, carry=["__key"])
    dropped = verdicts.where("not kept").select("__key").distinct()
    # Repeated rows share a verdict, so one is chosen here; a number each keeps all rows without words.
    has_words = F.coalesce(F.col(text_col).cast("string").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return (keyed.join(dropped, "__key", "left_anti")
            .withColumn("__number", F.when(~has_words, F.monotonically_increasing_id()))
            .dropDuplicates(["__key", "__number"]).drop("__key", "__number"))
