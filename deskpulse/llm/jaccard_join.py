"""Link documents whose sets of word n-grams are similar, without missing a pair.

Three bounds narrow the search, each of them exact:

1. Two sets with a Jaccard similarity of at least ``percent`` differ in a limited
   number of n-grams.  Cut the space of n-gram hashes into more parts than that,
   and at least one part must hold the same n-grams of both sets.  Sets are
   brought together by the content of such parts, which splits the corpus into
   families of similar documents.  Short texts that quote the same passage can
   meet by chance, so families are split again under other hashes.
2. A large family is held as a token-group matrix: its sets are split into groups
   of bounded size, and the union of each group's n-grams is stored once, cut by
   n-gram over many tasks.  A set can be linked into a group only if enough of its
   n-grams are in that union.  Sets that qualify for no group, not even their own,
   leave the family before it is split again.
3. A set is sent only to groups that it qualifies for, and compared exactly there.

Equal sets are one node throughout, so copies cost nothing.
"""

from __future__ import annotations

import functools
import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.llm.components import connected_components, smallest_labels
from deskpulse.llm.tables import discard, staged, table
from deskpulse.llm.tokens import text_chunks

GROUP_SETS = 2000   # sets in one group of the token-group matrix
GROUP_NGRAMS = 4_000_000    # and their n-grams
CLASS_RATIO = 1.4   # sizes that are searched with the same parts
PART_NGRAMS = 3     # n-grams that a part should have to bring sets together
RESPLITS = 1        # times that families are split again under other hashes
COLUMNS = 8192      # n-grams compared at once
PART_OF_UNION = 8_000_000   # n-grams of a family's sets, repeats included, that a task holds

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finishing steps of the SplitMix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str], n: int) -> list[np.ndarray]:
    """The distinct hashed ``n``-word shingles of each text, sorted.

    Words are runs without ASCII white space, with A-Z lower-cased.  A text with
    fewer words gives its whole word sequence as one shingle, one without words
    an empty set.
    """
    coded = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = LOWER[np.frombuffer(b" ".join([b"", *coded, b""]), np.uint8)]
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    start, stop = edge[::2], edge[1::2]
    # A word's hash is a polynomial of its bytes, read off from running sums.
    powers = np.cumprod(np.full(len(data), BASE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers)])
    back = np.cumprod(np.full(len(data), INVERSE))
    words = mixed((sums[stop] - sums[start]) * back[start])
    ends = np.cumsum([len(c) + 1 for c in coded])
    bounds = np.searchsorted(start, np.concatenate([[0], ends]))
    rolled = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n):
        rolled = rolled * BASE + words[k:len(words) - n + 1 + k]
    rolled = mixed(rolled)
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= n:
            sets.append(np.unique(rolled[a:b - n + 1]))
        elif b > a:
            whole = functools.reduce(lambda x, w: (x * int(BASE) + int(w)) % 2**64, words[a:b], int(b - a))
            sets.append(mixed(np.array([whole], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def set_id(shingles: np.ndarray) -> int | None:
    """A 64-bit name of a set; null for the empty set."""
    if not len(shingles):
        return None
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def document_sets(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id``, ``row`` (a hash of id and text), ``n_shingles`` and ``set_id`` of every document."""
    def sets(batches):
        for rows, texts in text_chunks(batches):
            found = shingle_sets(texts, n)
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "row": rows.column("row"),
                "n_shingles": pa.array([len(s) for s in found], pa.int64()),
                "set_id": pa.array([set_id(s) for s in found], pa.int64())})

    return keyed(docs).mapInArrow(sets, "doc_id long, row long, n_shingles long, set_id long")


def keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))


def size_class(size: int) -> int:
    return math.floor(math.log(size + 0.5) / math.log(CLASS_RATIO))


@functools.lru_cache(maxsize=None)
def class_parts(k: int, percent: int) -> tuple[int, np.ndarray]:
    """For pairs whose larger set is in class ``k``: spare parts, and the parts' inner borders.

    The spare parts are those that must agree however the allowed differences fall.
    """
    largest = math.ceil(CLASS_RATIO ** (k + 1)) + 1
    differ = (100 - percent) * 2 * largest // (100 + percent)
    spare = 4 + differ * 3 // 20 if differ else 1
    parts = differ + spare
    return spare, np.array([i * 2**64 // parts for i in range(1, parts)], np.uint64)


def set_parts(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the parts of one set; two similar sets have at least one in common.

    Parts with few n-grams say little: those below ``PART_NGRAMS`` are left out
    as long as they are fewer than the spare parts, since then a fuller part
    must agree too.  Otherwise the limit goes down until they are.
    """
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles))])
    out = []
    size = len(shingles)
    for k in range(size_class(size), size_class(size * 100 // percent) + 1):
        spare, borders = class_parts(k, percent)
        at = np.concatenate([[0], np.searchsorted(shingles, borders), [size]])
        held = np.diff(at)
        least = next(k for k in range(PART_NGRAMS, -1, -1) if (held < k).sum() < spare)
        place = np.flatnonzero(held >= least)
        out.append(mixed((sums[at[place + 1]] - sums[at[place]]) * BASE
                         + (place + (k << 32)).astype(np.uint64)))
    return np.concatenate(out)


def document_parts(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``part`` and ``set_id`` for all parts of all documents' sets."""
    def parts(batches):
        for _, texts in text_chunks(batches):
            for_set = {set_id(s): s for s in shingle_sets(texts, n) if len(s)}
            if for_set:
                found = [set_parts(s, percent) for s in for_set.values()]
                owners = np.repeat(np.array(list(for_set), np.int64), [len(p) for p in found])
                yield pa.RecordBatch.from_pydict({"part": np.concatenate(found).view(np.int64), "set_id": owners})

    return docs.select("text").mapInArrow(parts, "part long, set_id long")


def member_parts(members: DataFrame, percent: int, seed: int) -> DataFrame:
    """Like ``document_parts``, under other hashes, for sets that are to meet inside their family only."""
    def parts(batches):
        for batch in batches:
            for family, name, data in zip(*(batch.column(c).to_pylist() for c in ("component", "set_id", "shingles"))):
                found = set_parts(np.sort(mixed(np.frombuffer(data, np.uint64) + np.uint64(seed))), percent)
                own = mixed(found ^ np.uint64(family % 2**64)).view(np.int64)
                yield pa.RecordBatch.from_pydict({"part": own, "set_id": np.full(len(own), name, np.int64)})

    return members.select("component", "set_id", "shingles").mapInArrow(parts, "part long, set_id long")


def family_edges(parts: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` between set ids that join all sets with an equal part.

    Rows are sorted by part and set over all tasks, so that a part which many
    sets have is spread over several; each task ties its sets to the first one
    it sees, and the parts at task borders are tied together afterwards.
    """
    def ties(batches):
        part = lead = None
        for batch in batches:
            if not len(batch):
                continue
            p, s = (batch.column(i).to_numpy() for i in (0, 1))
            new = np.concatenate([[part is None or p[0] != part], p[1:] != p[:-1]])
            first = part is None
            run = np.cumsum(new)   # 0: goes on from the batch before
            leads = np.concatenate([[lead or 0], s[new]])[run]
            if first:
                yield border(p[0], s[0])
            part, lead = p[-1], leads[-1]
            far = leads != s
            if far.any():
                pairs = np.unique(np.stack([leads[far], s[far]]), axis=1)
                yield pa.RecordBatch.from_pydict({"a": pairs[0], "b": pairs[1],
                                                  "part": pa.nulls(pairs.shape[1], pa.int64())})
        if part is not None:
            yield border(part, lead)

    def border(part, lead):
        return pa.RecordBatch.from_pydict({"a": pa.array([lead], pa.int64()), "b": pa.array([lead], pa.int64()),
                                           "part": pa.array([part], pa.int64())})

    rows = parts.repartitionByRange("part", "set_id").sortWithinPartitions("part", "set_id")
    tied = staged(rows.mapInArrow(ties, "a long, b long, part long"), "ties")
    borders = tied.where("part is not null")
    across = borders.join(borders.groupBy("part").agg(F.min("a").alias("lead")), "part")
    return tied.where("part is null").select("a", "b").union(across.select("lead", "b")).distinct()


def linked_sets(members: list[tuple[int, bytes, int]], percent: int) -> list[tuple[int, int]]:
    """Edges that connect all similar sets among the groups at hand.

    ``members`` holds set id, shingles and group.  With two groups only links
    between them are looked for, with one group links inside it.
    """
    held = {s: (np.frombuffer(data, np.uint64), g) for s, data, g in members}
    ids = np.array(list(held))
    sets, group = [s for s, _ in held.values()], np.array([g for _, g in held.values()])
    sides = [np.flatnonzero(group == g) for g in np.unique(group)]
    left, right = sides[0], sides[-1]

    def qualified(queries, others):
        union = np.unique(np.concatenate([sets[i] for i in others]))
        return np.array([i for i in queries if len(sets[i]) * percent <= 100 * (
            union[np.searchsorted(union, sets[i]).clip(max=len(union) - 1)] == sets[i]).sum()], int)

    if len(sides) > 1:
        left = qualified(left, right)
        right = qualified(right, left) if len(left) else left
    if not len(left) or not len(right):
        return []
    rows = np.unique(np.concatenate([left, right]))
    tokens, column, seen = np.unique(np.concatenate([sets[i] for i in rows]), return_inverse=True, return_counts=True)
    # N-grams of a single set add nothing to any intersection.
    renumbered = np.where(seen > 1, np.cumsum(seen > 1) - 1, -1)[column]
    owner = np.repeat(np.arange(len(rows)), [len(sets[i]) for i in rows])
    owner, renumbered = owner[renumbered >= 0], renumbered[renumbered >= 0]
    a, b = np.searchsorted(rows, left), np.searchsorted(rows, right)
    common = np.zeros((len(a), len(b)), np.float64)
    order = np.argsort(renumbered, kind="stable")
    owner, renumbered = owner[order], renumbered[order]
    for first in range(0, int(renumbered[-1]) + 1 if len(renumbered) else 0, COLUMNS):
        i, j = np.searchsorted(renumbered, [first, first + COLUMNS])
        matrix = np.zeros((len(rows), min(COLUMNS, int(renumbered[-1]) + 1 - first)), np.float32)
        matrix[owner[i:j], renumbered[i:j] - first] = 1
        common += matrix[a] @ matrix[b].T
    size = np.array([len(sets[i]) for i in rows])
    linked = 100 * common >= percent * (size[a][:, None] + size[b][None, :] - common)
    # One edge per set is enough: spread the smallest label over the links.
    x, y = np.nonzero(linked)
    label = smallest_labels(len(rows), a[x], b[y])
    names = ids[rows]
    return [(int(names[i]), int(names[k])) for i, k in enumerate(label) if i != k]


def union_overlaps(members: DataFrame) -> DataFrame:
    """How many n-grams of each set are in the union of each group of its family.

    ``members`` has ``component``, ``set_id``, ``shingles``, ``own`` (the set's group)
    and ``ranges``, the number of parts that the family's unions are cut into.  An
    n-gram counts for the set's own group only if another set there has it too.
    Columns: ``set_id``, ``own``, ``other`` and ``overlap``, where that is not 0.
    """
    def pieces(batches):
        for batch in batches:
            rows = batch.to_pylist()
            for family in {r["component"] for r in rows}:
                sets = [r for r in rows if r["component"] == family]
                grams = np.concatenate([np.frombuffer(r["shingles"], np.uint64) for r in sets])
                owner = np.repeat(np.arange(len(sets)), [len(r["shingles"]) // 8 for r in sets])
                number = ((grams >> np.uint64(32)) * np.uint64(sets[0]["ranges"])) >> np.uint64(32)
                order = np.argsort(number, kind="stable")
                cuts = np.flatnonzero(np.diff(number[order])) + 1
                for at in np.split(order, cuts):
                    here, counts = np.unique(owner[at], return_counts=True)
                    # The lower half of an n-gram's hash is enough here: a rare mix-up only adds to an overlap.
                    yield pa.RecordBatch.from_pylist([{
                        "component": family, "range": int(number[at[0]]),
                        "sets": [sets[i]["set_id"] for i in here], "own": [sets[i]["own"] for i in here],
                        "counts": counts, "grams": grams[at].astype(np.uint32).tobytes()}], schema=piece)

    def overlaps(part: pa.Table) -> pa.Table:
        sets, own, counts = (part.column(c).combine_chunks().flatten().to_numpy() for c in ("sets", "own", "counts"))
        grams = np.concatenate([np.frombuffer(g, np.uint32) for g in part.column("grams").to_pylist()])
        known, gram = np.unique(grams, return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), counts)
        found = []
        for group in np.unique(own):
            inside = own[owner] == group
            times = np.bincount(gram[inside], minlength=len(known))
            overlap = np.bincount(owner, times[gram] > inside, minlength=len(sets)).astype(np.int64)
            at = np.flatnonzero(overlap)
            found.append((sets[at], own[at], np.full(len(at), group), overlap[at]))
        return pa.table(dict(zip(("set_id", "own", "other", "overlap"), map(np.concatenate, zip(*found)))))

    piece = pa.schema([("component", pa.int64()), ("range", pa.int64()), ("sets", pa.list_(pa.int64())),
                       ("own", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32())), ("grams", pa.binary())])
    cut = members.select("component", "set_id", "shingles", "own", "ranges").mapInArrow(
        pieces, "component long, range long, sets array<long>, own array<long>, counts array<int>, grams binary")
    return (cut.groupBy("component", "range").applyInArrow(overlaps, "set_id long, own long, other long, overlap long")
            .groupBy("set_id", "own", "other").agg(F.sum("overlap").alias("overlap")))


def open_groups(members: DataFrame, percent: int, split: bool = True) -> DataFrame:
    """Every set (``component``, ``set_id``, ``shingles``, ``size``) once for each group that may hold a similar one.

    Families of up to ``GROUP_SETS`` sets and ``GROUP_NGRAMS`` n-grams are one group,
    which all of them are sent to.  The sets of larger ones go where enough of
    their n-grams are in the group's union.  Adds ``own`` and ``other``, the set's
    group and the opened one.  Without ``split`` every family counts as one group,
    whatever its size.
    """
    families = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / GROUP_SETS, F.sum("size") / GROUP_NGRAMS)).alias("groups"),
        F.ceil(F.sum("size") / PART_OF_UNION).alias("ranges"))
    # Small beside the members, of which it holds one row per large family.
    large = staged(families.where("groups > 1"), "large-families")
    zero = F.lit(0).cast("long")
    columns = ["component", "set_id", "shingles", "size"]
    if large.isEmpty():
        return members.select(*columns, zero.alias("own"), zero.alias("other"))
    marked = members.join(large, "component", "left")
    own = F.pmod("set_id", "groups") if split else zero
    overlaps = union_overlaps(marked.where("groups is not null").withColumn("own", own))
    # Decided without the sets themselves, which then move only to the groups that they are sent to.
    opened = (overlaps.join(members.select("set_id", "size"), "set_id")
              .where(F.col("overlap") * 100 >= F.col("size") * percent).select("set_id", "own", "other"))
    sent = members.join(staged(opened, "open-groups"), "set_id").select(*columns, "own", "other")
    return sent.union(marked.where("groups is null").select(*columns, zero.alias("own"), zero.alias("other")))


def set_links(docs: DataFrame, sets: DataFrame, n: int, percent: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect all set ids whose similarity is at least ``percent``."""
    edges = staged(family_edges(document_parts(docs, n, percent)), "family-edges")
    if edges.isEmpty():
        return edges
    families = connected_components(edges)
    # One document stands for each set; only its text is read again.  Rows repeated as a whole
    # come along, which can only add to the bounds below.
    chosen = (sets.groupBy("set_id").agg(F.min("row").alias("row"))
              .join(families, F.col("set_id") == F.col("node")).select("row", "component"))

    def shingles(batches):
        for rows, texts in text_chunks(batches):
            found = shingle_sets(texts, n)
            yield pa.RecordBatch.from_pydict({
                "component": rows.column("component"), "set_id": pa.array([set_id(s) for s in found], pa.int64()),
                "shingles": pa.array([s.tobytes() for s in found], pa.binary()),
                "size": pa.array([len(s) for s in found], pa.int64())})

    # A merge join at every size: the documents to read again grow with the corpus.
    held = staged(keyed(docs).join(staged(chosen, "chosen").hint("merge"), "row").select("text", "component")
                  .mapInArrow(shingles, "component long, set_id long, shingles binary, size long"), "members")
    members = staged(open_groups(held, percent, split=False), "linkable")
    discard(held)
    for seed in range(1, RESPLITS + 1):
        edges = staged(family_edges(member_parts(members, percent, seed)), "family-edges")
        if edges.isEmpty():
            return edges
        families = connected_components(edges).withColumnRenamed("node", "set_id")
        members = members.select("set_id", "shingles", "size").join(families, "set_id")
    sent = open_groups(staged(members, "members"), percent).withColumns(
        {"low": F.least("own", "other"), "high": F.greatest("own", "other")})

    def compare(part: pa.Table) -> pa.Table:
        found = linked_sets(list(zip(*(part.column(c).to_pylist() for c in ("set_id", "shingles", "own")))), percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                         "b": pa.array([b for _, b in found], pa.int64())})

    return staged(sent.groupBy("component", "low", "high").applyInArrow(compare, "a long, b long"), "links")


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Every document with the group of similar ones it belongs to.

    Documents are linked when their sets of ``n``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100.  Columns: ``doc_id``, ``row``,
    ``n_shingles``, ``component_id`` (the smallest id that links lead to) and
    ``keep_row`` (the ``row`` of that document).  Documents without words are
    linked with nothing.  Null ids come last when the smallest is chosen.
    """
    sets = staged(document_sets(docs, n), "sets")
    links = set_links(docs, sets, n, percent)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    groups = sets.where("set_id is not null").groupBy("set_id").agg(first, F.count("*").alias("n_docs"))
    if links.isEmpty():
        groups = groups.withColumn("component", F.lit(None).cast("long"))
    else:
        groups = groups.join(connected_components(links), F.col("set_id") == F.col("node"), "left").drop("node")
    groups = staged(groups, "groups")
    smallest = (groups.where("component is not null").groupBy("component")
                .agg(F.min("first").alias("smallest")))
    # Sets of one document without links need no answer; theirs is the document itself.
    answers = (groups.where("component is not null or n_docs > 1").join(smallest, "component", "left")
               .select("set_id", F.coalesce("smallest", "first").alias("keep")))
    found = F.col("keep").isNotNull()
    return sets.join(staged(answers, "answers"), "set_id", "left").select(
        "doc_id", "row", "n_shingles",
        F.when(found, F.col("keep.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(found, F.col("keep.row")).otherwise(F.col("row")).alias("keep_row"))


def drop_similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of similar ones; those without words all stay."""
    drop = similar_documents(docs, n, percent).where("row != keep_row").select("row")
    blank = F.length(F.translate(F.coalesce("text", F.lit("")), " \t\n\x0b\x0c\r", "")) == 0
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row"), blank.alias("blank"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("own"))
    left = rows.join(staged(drop.distinct(), "similar"), "row", "left_anti")
    # Rows repeated as a whole share their hash.
    copy = F.row_number().over(Window.partitionBy("row").orderBy(F.lit(0)))
    return left.withColumn("copy", copy).where((F.col("copy") == 1) | F.col("blank")).select("own.*")


def similar_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents of the whole ``documents`` table that share 85% of their 4-word shingles."""
    return similar_documents(table(spark, folder, "documents"), n=4, percent=85).select(
        "doc_id", "n_shingles", "component_id")
