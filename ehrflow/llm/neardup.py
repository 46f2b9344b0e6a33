"""Near-duplicate documents by the words they share.

Documents are posted under the coordinates of their MinHash signatures and
the values there.  Equal sets of shingles are one class from the start.
Documents that meet in a posting list count the coordinates in which they
collide, and those with enough collisions are compared on their full sets.
Only the links that join two components leave the task, so a large group of
near copies never turns into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ehrflow.llm.spans import keyed, shuffle_parts, whole_groups
from ehrflow.llm.textblocks import Block, Fingerprints, mix, runs_to_index, text_blocks, word_prints
from ehrflow.operators.components import mapped, smallest_reachable
from ehrflow.sources.tables import written

SHINGLE = 5
PERCENT = 80
#: Coordinates of a signature, and in how many two documents must collide to be compared.
#: Texts of similarity 0.8 collide in fewer with a chance of 2e-7.
COORDINATES = 20
MATCHES = 6
#: The lists of the first coordinates find nearly all links; in the others only those between components are left.
FIRST_LISTS = 4
#: Documents of a posting list in one part; a task compares two parts at most.
LIST_PART = 1500
#: Parts by which a frequent posting list is spread when it meets its count.
SPREAD = 16


class Shingler:
    """Distinct shingles of the documents of a block, as sorted 64-bit prints."""

    def __init__(self, words: int) -> None:
        self.words, self.prints = words, Fingerprints()

    def __call__(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Shingles, document by document, and the number of each document."""
        word, row = word_prints(block, self.prints)
        n, k = np.bincount(row, minlength=len(block.starts)), self.words
        shingle, size = word.copy(), len(word)
        reach = np.minimum(n[row], k)
        last = np.cumsum(n)[row]  # word after the document's last
        for step in range(1, k):
            more = np.arange(size) + step < np.minimum(last, size)
            more &= step < reach
            shingle[more] = mix(shingle[more]) + word[np.flatnonzero(more) + step]
        # A document of fewer words is one shingle, which its length tells from others.
        whole = np.arange(size) + reach <= last
        first = np.arange(size) == (last - n[row])
        take = np.where(n[row] < k, first, whole)
        shingle, row = mix(shingle[take] + reach[take].astype(np.uint64)), row[take]
        order = np.lexsort((shingle, row))
        shingle, row = shingle[order], row[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1])
        shingle = shingle[new]
        return shingle, np.bincount(row[new], minlength=len(block.starts))


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per row the size of its set, a 128-bit print of the set, and its signature: a key for each coordinate and value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        factors = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, COORDINATES).astype(np.uint64) | np.uint64(1)
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                shingle, count = shingler(block)
                some = np.flatnonzero(count)
                at = (np.cumsum(count) - count)[some]
                sums = np.zeros((2, len(count)), np.uint64)
                keys = np.zeros((len(some), COORDINATES), np.uint64)
                if len(some):
                    sums[0, some] = np.add.reduceat(mix(shingle), at)
                    sums[1, some] = np.add.reduceat(mix(shingle ^ np.uint64(0x5DEECE66D)), at)
                    for i, f in enumerate(factors):
                        keys[:, i] = mix(mix(np.minimum.reduceat(shingle * f ^ (shingle * f >> np.uint64(32)), at)) + np.uint64(i))
                offsets = np.concatenate([[0], np.cumsum((count > 0) * COORDINATES)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(count)), pa.array(count), *(pa.array(s.view(np.int64)) for s in sums), pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.reshape(-1).view(np.int64)))],
                    names=["doc_id", "n_shingles", "set1", "set2", "signature"],
                )

    return docs.select("doc_id", "print", "text").mapInArrow(run, "doc_id bigint, n_shingles bigint, set1 bigint, set2 bigint, signature array<bigint>")


def in_shared_lists(posts: DataFrame) -> DataFrame:
    """``posts`` (``doc_id``, ``list``, ``key``) with the ``size`` of their posting list; those alone in theirs go."""
    sizes = posts.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    sizes = written(sizes.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))), "posting-lists")
    return posts.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int")).join(sizes, ["key", "part"]).drop("part")


def prefix_posts(posts: DataFrame, matches: int = MATCHES) -> DataFrame:
    """The posts in which any two documents that collide ``matches`` times must meet at least once.

    Lists are ordered from short to long.  The shortest one that two such
    documents share has ``matches - 1`` more behind it, so the last
    ``matches - 1`` lists of every document can be skipped, and documents in
    fewer than ``matches`` shared lists go altogether.
    """
    of = in_shared_lists(posts).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("size", "key", "list"))).alias("lists"))
    short = of.filter(F.size("lists") >= matches).select("doc_id", F.explode(F.slice("lists", F.lit(1), F.size("lists") - matches + 1)).alias("at"))
    return in_shared_lists(written(short.select("doc_id", "at.list", "at.key"), "prefix-posts"))


def colliding(signature: np.ndarray, task: np.ndarray, label: np.ndarray, matches: int) -> np.ndarray:
    """Which rows collide in ``matches`` coordinates with a row of the same task and another label; tasks stand together."""
    _, first, size = np.unique(task, return_index=True, return_counts=True)
    end = np.repeat(first + size, size)
    found, at, ahead = np.zeros(len(task), bool), np.arange(len(task)), 1
    while len(at := at[at + ahead < end[at]]):
        hit = at[((signature[at] == signature[at + ahead]).sum(1) >= matches) & (label[at] != label[at + ahead])]
        found[hit] = found[hit + ahead] = True
        ahead += 1
    return found


def candidates(members: DataFrame, matches: int = MATCHES) -> DataFrame:
    """Of the members of each ``task`` (``doc_id``, ``label``, ``signature``) those with enough collisions to be compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            signature = table.column("signature").combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
            found = colliding(signature, table.column("task").to_numpy(), table.column("label").to_numpy(), matches)
            yield from table.select(["task", "doc_id", "label"]).filter(pa.array(found)).to_batches()

    parts = shuffle_parts(members.sparkSession)
    rows = members.select("task", "doc_id", "label", "signature").repartition(parts, "task").sortWithinPartitions("task")
    return rows.mapInArrow(run, "task bigint, doc_id bigint, label bigint")


def joining_links(shingle: np.ndarray, count: np.ndarray, label: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between members of different components whose sets are similar enough.

    Any such pair has a member outside the largest component, so only those
    are compared with all others; each comparison counts the shingles shared
    with every member at once.
    """
    _, component = np.unique(label, return_inverse=True)
    members = len(count)
    _, number = np.unique(shingle, return_inverse=True)
    holder = np.repeat(np.arange(members), count)
    order = np.argsort(number, kind="stable")
    held, holders = np.bincount(number), holder[order]
    begin, own = np.cumsum(held) - held, np.cumsum(count) - count
    waiting, links = np.ones(members, bool), []
    while True:
        outside = np.flatnonzero(waiting & (component != np.bincount(component).argmax()))
        if not len(outside):
            return links
        one = outside[0]
        waiting[one] = False
        mine = number[own[one] : own[one] + count[one]]
        shared = np.bincount(holders[runs_to_index(begin[mine], held[mine])], minlength=members)
        near = np.flatnonzero((100 * shared >= percent * (count[one] + count - shared)) & (component != component[one]))
        for part in np.unique(component[near]):
            other = near[component[near] == part][0]
            links.append((int(label[one]), int(label[other])))
            component[component == part] = component[one]


def links_in_lists(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare the members of each ``task`` (``doc_id``, ``label``, ``text``) and return links between labels."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        task, labels, sets, sizes = None, [], [], []

        def links() -> Iterator[pa.RecordBatch]:
            if len(sizes) > 1:
                found = joining_links(np.concatenate(sets), np.array(sizes), np.array(labels), percent)
                if found:
                    a, b = zip(*found)
                    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        for batch in batches:
            tasks, of = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for block in text_blocks(batch.column(2)):
                shingle, count = shingler(block)
                at = np.concatenate([[0], np.cumsum(count)])
                for i in range(len(count)):
                    if tasks[block.first + i] != task:
                        yield from links()
                        task, labels, sets, sizes = tasks[block.first + i], [], [], []
                    labels.append(of[block.first + i])
                    sets.append(shingle[at[i] : at[i + 1]])
                    sizes.append(int(count[i]))
        yield from links()

    parts = shuffle_parts(members.sparkSession)
    return members.select("task", "label", "text").repartition(parts, "task").sortWithinPartitions("task").mapInArrow(run, "a bigint, b bigint")


def in_part(parts: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(1)), parts).cast("int")


def neighbouring_parts(posts: DataFrame) -> DataFrame:
    """Tasks for the first lists: long ones are cut into parts, and each part meets the next, in a ring.

    That joins a large group of near copies at two copies of each row, however
    long its lists are.  Lists of up to two parts are compared whole.
    """
    parts = F.ceil(F.col("size") / LIST_PART).cast("int")
    rows = posts.filter(F.col("list") < FIRST_LISTS).withColumn("parts", parts).withColumn("part", in_part(F.col("parts")))
    meets = F.when(F.col("parts") <= 2, F.array(F.lit(0))).otherwise(F.array("part", F.pmod(F.col("part") + 1, F.col("parts"))))
    rows = rows.withColumn("meets", F.explode(meets)).withColumn("label", F.col("doc_id"))
    return rows.withColumn("task", F.xxhash64("key", "meets")).select("task", "doc_id", "label")


def differing_members(posts: DataFrame) -> DataFrame:
    """Tasks in which all members of a list meet that are still in different components.

    Most members of a long list have one label by now.  They stay in a part
    each, and only the others are copied to all parts.
    """
    rows = posts.filter((F.col("list") >= FIRST_LISTS) | (F.col("size") > 2 * LIST_PART))
    counts = rows.groupBy("key", "label").agg(F.count("*").alias("n"))
    lists = counts.groupBy("key").agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.max("n").alias("most"), F.sum("n").alias("all")).filter("all > most")
    main_parts, other_parts = (F.ceil(n / LIST_PART).cast("int") for n in (F.col("most"), F.col("all") - F.col("most")))
    rows = rows.join(lists.select("key", "main", main_parts.alias("main_parts"), other_parts.alias("other_parts")), "key")
    each = lambda parts, task: F.transform(F.sequence(F.lit(0), F.col(parts) - 1), task)
    task = lambda across, a, b: F.struct(F.lit(across).alias("across"), a.cast("int").alias("a"), b.cast("int").alias("b"))
    own = in_part(F.col("other_parts"))
    among = F.filter(each("other_parts", lambda b: task(False, F.least(own, b), F.greatest(own, b))), lambda t: t["a"] != t["b"])
    tasks = F.when(F.col("label") == F.col("main"), each("other_parts", lambda b: task(True, in_part(F.col("main_parts")), b))).otherwise(
        F.concat(each("main_parts", lambda a: task(True, a, own)), among)
    )
    return rows.withColumn("at", F.explode(tasks)).withColumn("task", F.xxhash64("key", "at.across", "at.a", "at.b")).select("task", "doc_id", "label")


def near_duplicates(docs: DataFrame, words: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Components of documents whose shingle sets have a Jaccard similarity of ``percent`` and more.

    Words are what white space separates, with A-Z in lower case; shingles are
    runs of ``words`` words, and a shorter text is one shingle.  Returns per
    row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id``
    reachable by links) and ``kept``.  Texts without words and null texts are
    linked with nothing.  Rows that share an id count as one document.
    """
    docs = keyed(docs)
    sets = written(signatures(docs, words), "shingle-sets")
    same = ["n_shingles", "set1", "set2"]
    classes = written(sets.filter("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("first"), F.first("signature").alias("signature")), "shingle-classes")
    own = classes.select(F.col("first").alias("doc_id"), "signature")
    posts = written(prefix_posts(own.select("doc_id", F.posexplode("signature").alias("list", "key"))), "shared-posts")
    texts = written(docs.join(posts.select("doc_id").distinct(), "doc_id").select("doc_id", "text").dropDuplicates(["doc_id"]), "posted-texts")
    links = labels = None
    for turn in (neighbouring_parts, differing_members):
        members = turn(posts) if labels is None else turn(mapped(posts.withColumn("label", F.col("doc_id")), "label", labels))
        near = written(candidates(members.join(own, "doc_id")), "near-candidates")
        new = links_in_lists(near.join(texts, "doc_id"), words, percent)
        links = written(new if links is None else links.unionByName(new), "near-links")
        labels = written(smallest_reachable(links), "near-components")
    of_class = written(mapped(classes.select(*same, F.col("first").alias("component_id")), "component_id", labels), "class-components")
    component = F.coalesce("component_id", "doc_id")
    return sets.join(of_class, same, "left").select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
