"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles, and a document's sketch holds its
``SKETCH`` smallest. Inverted lists of these values give the pairs to look at,
the sketch of a pair's union estimates their similarity, and the full shingle
sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.components import connected_components
from fleetpulse.session import stored
from fleetpulse.llm.text import signed, window_hashes, word_hashes

SKETCH = 48
#: Least share of a union's sketch (percent) that two documents must have in common to be
#: compared in full. At a similarity of 80 %, a 48-value sketch falls below it about once in
#: two million pairs.
LEAST_ESTIMATE = 50


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Hashes of the distinct shingles in ascending order; A-Z count as a-z.

    A text with fewer words than ``size`` has its whole word sequence as one
    shingle; one without words, or null, has none.
    """
    words = word_hashes(text and text.lower())
    return np.unique(signed(window_hashes(words, min(size, len(words)) or 1)))


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, digest, sketch = [], [], []
            for text in batch["text"]:
                values = shingle_set(text.as_py(), size)
                count.append(len(values))
                digest.append(xxhash.xxh3_128_digest(values))
                sketch.append(values[:SKETCH])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(count, pa.int64()),
                    "digest": pa.array(digest, pa.binary()),
                    "sketch": pa.array(sketch, pa.list_(pa.int64())),
                }
            )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, digest binary, sketch array<long>")


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in zip(_parts(batch["doc_id"]), _parts(batch["text"]), strict=True):
                sets = [shingle_set(text.as_py(), size) for text in texts]
                yield pa.record_batch({"id": ids, "shingles": pa.array(sets, pa.list_(pa.int64()))})

    return docs.mapInArrow(run, "id long, shingles array<long>")


def _parts(values: pa.Array, size: int = 500) -> Iterator[pa.Array]:
    return (values[at : at + size] for at in range(0, len(values), size))


def _share(percent: Column | int, of: Column) -> Column:
    """``percent`` of a whole number, rounded up."""
    return F.floor((percent * of + 99) / 100)


def _rarest(values: DataFrame) -> DataFrame:
    """Inverted lists that any two similar sets meet in.

    ``values`` has a row (id, value, total, needed, ...) per element of a set of
    ``total``. Two sets with ``needed`` elements in common also have one in
    common among the rarest ``total - needed + 1`` of each, in one order for
    all. Elements of a single set come first and need no list, so a text that shares a long
    passage with thousands, and not most of its words, is in no long list.
    Adds ``alone``, the number of such elements, and ``left``, how many that other
    sets hold too come from this one on: two sets that meet here first have no more in common.
    """
    own = [name for name in values.columns if name != "value"]
    counts = values.groupBy("value").agg(F.count("*").alias("found")).where("found > 1")
    shared = values.join(counts, "value").groupBy(*own)
    lists = shared.agg(F.sort_array(F.collect_list(F.struct("found", "value"))).alias("held"))
    held = F.size("held")
    spare = (held - F.col("needed") + 1).cast("int")
    rare = F.posexplode(F.slice("held.value", F.lit(1), spare)).alias("at", "value")
    lists = lists.where(spare > 0).select(*own, held.alias("held"), rare)
    return lists.select(*own, "value", (F.col("total") - F.col("held")).alias("alone"), F.expr("held - at as left"))


def _with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    for side in ("a", "b"):
        own = table.select(F.col("id").alias(side), F.col(column).alias(f"of_{side}"))
        pairs = pairs.join(own, side)
    return pairs


def _compared(pairs: DataFrame, sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """Full sets (of_a, of_b) and similarity in percent of ``pairs`` (a, b) whose sketches are alike."""
    union = F.slice(F.sort_array(F.array_union("of_a", "of_b")), 1, SKETCH)
    common = F.size(F.array_intersect(F.array_intersect(union, "of_a"), F.col("of_b")))
    likely = _with_both(pairs, sketches, "sketch").where(common * 100 >= F.size(union) * LEAST_ESTIMATE)
    common = F.size(F.array_intersect("of_a", "of_b"))
    whole = F.size("of_a") + F.size("of_b") - common
    # Rounded down, which no whole threshold notices.
    return _with_both(likely.select("a", "b"), sets, "shingles").withColumn("percent", F.floor(common * 100 / whole))


def _around_hubs(members: DataFrame, threshold: int) -> tuple[DataFrame, DataFrame]:
    """Links, and pairs to compare, between sets that are near one hub.

    ``members`` has (a, hub, n, apart, linked); ``apart`` holds the elements that only one of a
    set of ``n`` and its hub has. Two sets differ by what is apart in one of them
    alone. With ``excess = (100 + threshold) * size(apart) - (100 - threshold) * n``, they are
    similar exactly if their excesses add up to no more than
    ``2 * (100 + threshold)`` for each element apart in both. So if the sum is not
    positive, they are linked, and both are linked to the set of least excess
    too; else they share rare elements of ``apart``, whose lists stay short
    where nearly all members share the text itself.
    """
    more, less = 100 + threshold, 100 - threshold
    excess = more * F.size("apart") - less * F.col("n")
    members = members.withColumn("excess", excess.cast("long"))
    least = members.groupBy("hub").agg(F.min(F.struct("excess", "a")).alias("least"), F.every("linked").alias("whole"))
    members = members.join(least.where("not whole"), "hub")
    members = members.withColumn("settled", F.expr("excess + least.excess <= 0"))
    links = members.where("settled and a <> least.a").select("a", F.col("least.a").alias("b"))

    needed = F.expr("if(settled, excess - least.excess + 1, excess + least.excess)")
    values = members.select(
        F.col("a").alias("id"),
        "hub",
        "excess",
        "settled",
        F.size("apart").alias("total"),
        F.ceil(needed / (2 * more)).alias("needed"),
        F.explode("apart").alias("value"),
    )
    lists = stored(_rarest(values.withColumn("value", F.xxhash64("hub", "value"))), "hub-lists")
    a, b = lists.where("not settled").alias("x"), lists.alias("y")
    once = F.expr("y.settled or x.id < y.id")
    enough = F.least("x.left", "y.left") * 2 * more >= F.col("x.excess") + F.col("y.excess")
    pairs = a.join(b, (F.col("x.value") == F.col("y.value")) & once & enough)
    return links, pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))


def _crossing(lists: DataFrame) -> DataFrame:
    """The lists with several components and several hubs, and the most frequent of these labels."""
    labels = F.array(
        F.struct(F.lit(False).alias("is_hub"), F.col("component").alias("label")),
        F.struct(F.lit(True).alias("is_hub"), F.col("hub").alias("label")),
    )
    labels = lists.select("value", F.explode(labels).alias("main")).groupBy("value", "main").agg(F.count("*").alias("n"))
    found = labels.groupBy("value").agg(
        F.count_if("main.is_hub").alias("hubs"),
        F.count("*").alias("labels"),
        F.max_by("main", F.struct("n", "main")).alias("main"),
    )
    return found.where("hubs > 1 and labels - hubs > 1").select("value", "main")


def near_duplicates(docs: DataFrame, size: int = 5, threshold: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``threshold`` percent.

    Returns (doc_id, n_shingles, component_id) for each row of ``docs``
    (doc_id, text): ``component_id`` is the smallest doc_id that links lead to,
    its own included. A null or empty text, or a null doc_id, has no links.
    Rows with a repeated doc_id are judged each by its own text. An empty table
    gives an empty result.

    Documents with equal sets are one class, however many there are. In the
    lists of sketch values each class is first compared with one hub, the
    member with the fewest values of its own, which joins most of a large
    group of near copies without forming its pairs. Classes near the same hub
    are then told apart by how they differ from it. What still meets a
    member of another component and another hub is compared by its full sets: their rarest
    shingles are listed, and in each list only members outside its main
    component or hub are paired with the others.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    sketches = stored(_sketches(texts, size), "sketches")
    linked = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = stored(
        linked.groupBy("digest").agg(
            F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")
        ),
        "sketch-classes",
    )
    # With few shingles, the sketches of a similar pair hold both sets whole.
    least = F.when(F.col("n") * 100 <= threshold * SKETCH, threshold).otherwise(LEAST_ESTIMATE)
    held = F.size("sketch")
    values = classes.select(
        "id", F.explode("sketch").alias("value"), held.alias("total"), _share(least, held).alias("needed")
    )
    lists = stored(_rarest(values), "sketch-lists")
    listed = lists.select(F.col("id").alias("doc_id")).distinct()
    sets = stored(_full_sets(texts.join(listed, "doc_id", "left_semi"), size), "shingle-sets")

    hubs = lists.groupBy("value").agg(F.min_by("id", F.struct("alone", "id")).alias("hub"))
    pairs = lists.join(hubs, "value").groupBy("id").agg(F.mode("hub", True).alias("b"))
    pairs = pairs.select(F.col("id").alias("a"), "b").where("a <> b")
    near = _compared(pairs, classes, sets).where(F.col("percent") >= LEAST_ESTIMATE)
    apart = F.concat(F.array_except("of_a", "of_b"), F.array_except("of_b", "of_a"))
    alike = F.col("percent") >= threshold
    members = stored(
        near.select("a", F.col("b").alias("hub"), F.size("of_a").alias("n"), apart.alias("apart"), alike.alias("linked")),
        "hub-members",
    )
    links, around = _around_hubs(members, threshold)
    first = stored(members.where("linked").select("a", F.col("hub").alias("b")).union(links), "hub-links")
    groups = connected_components(first)
    near = members.select(F.col("a").alias("id"), "hub")

    def grouped(table: DataFrame) -> DataFrame:
        table = table.join(groups, "id", "left").join(near, "id", "left")
        return table.withColumns({name: F.coalesce(name, "id") for name in ("component", "hub")})

    lists = grouped(lists)
    open_ids = lists.join(_crossing(lists), "value").select("id").distinct()
    n = F.size("shingles")
    values = sets.join(open_ids, "id").select(
        "id", F.explode("shingles").alias("value"), n.alias("total"), _share(threshold, n).alias("needed")
    )
    rest = stored(grouped(_rarest(values)), "shingle-lists")
    mixed = rest.join(_crossing(rest), "value")
    outside = mixed.where("if(main.is_hub, hub, component) <> main.label")
    common = F.least("x.left", "y.left")
    enough = common * 100 >= (F.col("x.total") + F.col("y.total") - common) * threshold
    differ = F.expr("x.value = y.value and x.component <> y.component and x.hub <> y.hub")
    pairs = outside.alias("x").join(mixed.alias("y"), differ & enough)
    pairs = pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).union(around)
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    found = _compared(pairs, classes, sets).where(F.col("percent") >= threshold)
    groups = connected_components(first.union(found.select("a", "b")))

    labels = classes.join(groups, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    found = sketches.join(labels, "digest", "left")
    single = F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
    return found.select(
        "doc_id",
        "n_shingles",
        F.when(single, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )
