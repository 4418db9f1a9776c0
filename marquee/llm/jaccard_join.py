"""Link documents whose word shingles overlap, exactly, by Jaccard similarity.

A token-group matrix does the join.  Similar documents are put in small
groups; a group's tokens are united; a document's overlap with that union
bounds its overlap with every member, so only groups that pass the bound
are opened and compared member by member.

1. Documents with equal shingle sets become one set.  Two sets that are
   similar enough share one of their first tokens in a fixed order of all
   tokens (a prefix of about 15 %), so sets that share none are done.
   Frequent tokens come last in that order, which keeps boilerplate out of
   the prefixes.
2. Sets that share prefix tokens gather in groups around the smallest set
   id among them; large gatherings are dealt out over several groups, each
   with the central set in it.  Comparing inside the groups joins nearly
   all copies into components.
3. What is still apart is compared where it may be linked.  Sets that share
   prefix tokens are gathered with a matrix that has a row of bits for each
   set, about one bit for each of its tokens.  Bits in which two rows differ
   bound the tokens that the sets do not share, which rules out nearly all
   pairs before any text is read.  So texts move for pairs that are similar or
   close to it, not for all that have a passage in common.

Every pair is either compared, excluded by a bound, or already connected:
the components are exact.  Shingles and sets are told apart by 64-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.tables import id_and_text, read_table, stored
from marquee.llm.text_arrays import (
    LOWER_CASE,
    NOT_SPACE,
    combined,
    mix,
    prefix_hashes,
    span_hashes,
    text_blocks,
    word_spans,
)
from marquee.operators.graph import connected_components

GROUP_SETS = 32
# A token in more than one of so many documents counts as frequent.  There
# are at most FREQUENT_ONE_IN times the mean shingles of a document of them.
FREQUENT_ONE_IN = 2000
# Sets that share tokens are compared in parts of about so many.
GATHERED_SETS = 4096
# Rows of a gathering's matrix that are compared with the others at once.
COMPARED_ROWS = 64
# A frequent token's sets are dealt out over so many tasks.
SALTS = 32


def shingle_sets(column: pa.Array, words_each: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, as hashes."""
    for first, last, data, offsets in text_blocks(column):
        data = LOWER_CASE[data]
        starts, ends, of_text = word_spans(NOT_SPACE, data, offsets)
        words = span_hashes(prefix_hashes(data), starts, ends)
        shingles = combined(words, words_each)
        for a, b in zip(of_text[:-1].tolist(), of_text[1:].tolist()):
            if b - a >= words_each:
                own = np.sort(shingles[a:b - words_each + 1])
                yield own[np.concatenate([[True], own[1:] != own[:-1]])]
            elif b > a:
                yield combined(words[a:b], b - a) + np.uint64(b - a)
            else:
                yield words[:0]


def set_id(tokens: np.ndarray) -> int:
    """A 64-bit hash of a set."""
    with np.errstate(over="ignore"):
        return int(mix(np.array([mix(tokens).sum(dtype=np.uint64) + np.uint64(len(tokens))])).view(np.int64)[0])


def token_bits(tokens: np.ndarray) -> bytes:
    """At least one bit for each token of a set, a power of two of them.

    A bit tells whether an odd number of tokens falls on it.  So each token
    that only one of two sets has turns one bit, and the bits in which their
    rows differ are never more than those tokens.
    """
    size = max(64, 1 << (len(tokens) - 1).bit_length())
    times = np.bincount((mix(tokens) & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits((times & 1).astype(np.uint8)).tobytes()


def _frequent_tokens(documents: DataFrame, words_each: int) -> np.ndarray:
    """Tokens that stand out in some batch and in the corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), words_each))
            tokens = np.sort(np.concatenate([np.zeros(0, np.uint64), *sets]))
            cuts = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]])) if len(tokens) else np.zeros(0, np.int64)
            times = np.diff(np.append(cuts, len(tokens)))
            often = times > max(2, len(sets) // FREQUENT_ONE_IN)
            yield pa.RecordBatch.from_arrays([pa.array(tokens[cuts[often]].view(np.int64)), pa.array(times[often])], ["token", "times"])

    least = documents.count() // FREQUENT_ONE_IN
    rows = (documents.select("text").mapInArrow(count, "token long, times long")
            .groupBy("token").agg(F.sum("times").alias("times")).where(F.col("times") > max(2, least)))
    return np.sort(rows.select("token").toPandas()["token"].to_numpy(np.int64).view(np.uint64))


def _prefixes(documents: DataFrame, words_each: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Of each document: n_shingles, its set's id and bits, and the set's prefix,
    in which the tokens from place ``rare`` on are frequent."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, bits, prefixes, rare = [], [], [], [], []
            for tokens in shingle_sets(batch.column("text"), words_each):
                n = len(tokens)
                sizes.append(n)
                ids.append(set_id(tokens) if n else None)
                bits.append(token_bits(tokens) if n else None)
                rare.append(n)
                if len(frequent) and n:
                    last = frequent[np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)] == tokens
                    tokens = np.concatenate([tokens[~last], tokens[last]])
                    rare[-1] = n - int(last.sum())
                prefixes.append(tokens[:n - -(-percent * n // 100) + 1 if n else 0].view(np.int64))
            ends = np.cumsum([0, *map(len, prefixes)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *prefixes])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
                                              pa.array(ids, pa.int64()), pa.array(bits, pa.binary()), pa.array(rare, pa.int64()), lists],
                                             ["doc_id", "text_key", "n_shingles", "set", "bits", "rare", "prefix"])
    return (documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
                     .mapInArrow(step, "doc_id long, text_key long, n_shingles long, set long, bits binary, rare long, prefix array<long>"))


class _Links:
    """Union-find over the components in one comparison."""

    def __init__(self):
        self.above: dict[int, int] = {}

    def top(self, x: int) -> int:
        while (y := self.above.get(x, x)) != x:
            x = y
        return x

    def join(self, a: int, b: int) -> None:
        self.above[max(self.top(a), self.top(b))] = min(self.top(a), self.top(b))


def compare(queries: list[tuple[int, int, np.ndarray]], group: list[tuple[int, int, np.ndarray]], percent: int) -> list[tuple[int, int]]:
    """Links between ``queries`` and members of ``group``, each given as
    (set, component, tokens): enough to connect all that belong together."""
    known, found = _Links(), []
    size = np.array([len(t) for *_, t in group])
    tokens = np.concatenate([t for *_, t in group])
    starts = np.cumsum(size) - size
    union = None
    for one, part, own in queries:
        apart = np.array([known.top(part) != known.top(p) for _, p, _ in group])
        fits = apart & (100 * np.minimum(size, len(own)) >= percent * np.maximum(size, len(own)))
        if not fits.any():
            continue
        if len(group) > 1:
            union = np.unique(tokens) if union is None else union
            shared = (union[np.minimum(np.searchsorted(union, own), len(union) - 1)] == own).sum()
            if 100 * shared < percent * max(len(own), size[fits].min()):
                continue
        inside = own[np.minimum(np.searchsorted(own, tokens), len(own) - 1)] == tokens
        both = np.add.reduceat(inside, starts, dtype=np.int64)
        for k in np.flatnonzero(fits & (100 * both >= percent * (size + len(own) - both))).tolist():
            other, its_part, _ = group[k]
            if known.top(part) != known.top(its_part):
                known.join(part, its_part)
                found.append((one, other))
    return found


def _members(texts: list[str], sets: list[int], words_each: int) -> list[tuple[int, int, np.ndarray]]:
    """(set, component, tokens) of a group's texts, each its own component."""
    tokens = shingle_sets(pa.array(texts, pa.string()), words_each)
    return [(s, s, t) for s, t in zip(sets, tokens)]


def _edges(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["src", "dst"])


def _compare_within(words_each: int, percent: int):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                leader, members = batch.column("leader")[k].as_py(), batch.column("members")[k].as_py()
                group = _members([m["text"] for m in members], [m["set"] for m in members], words_each)
                group.sort(key=lambda m: m[0] != leader)
                yield _edges(compare(group, group, percent))
    return step


def _compare_pairs(words_each: int, percent: int):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (shingle_sets(batch.column(f"text_{side}"), words_each) for side in ("a", "b"))
            a, b = batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist()
            yield _edges([link for x, y, s, t in zip(a, b, one, two) for link in compare([(x, x, s)], [(y, y, t)], percent)])
    return step


def close_pairs(n: np.ndarray, component: np.ndarray, bits: list[bytes], one: np.ndarray, two: np.ndarray,
                percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Members of ``one`` and ``two`` (places in the other arrays) that lie in
    different components and that sizes and bits do not rule out as similar."""
    return ((x, y) for x, y, _ in _pairs_and_distances(n, component, bits, one, two, percent))


def _pairs_and_distances(n: np.ndarray, component: np.ndarray, bits: list[bytes], one: np.ndarray, two: np.ndarray,
                         percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    width = np.array([len(b) for b in bits])
    for least in np.unique(width).tolist():
        # Rows of more bits are folded to the shorter ones they are compared with.
        rows, at = [], np.zeros(len(n), np.int64)
        for k in np.unique(np.concatenate([one, two])).tolist():
            if width[k] >= least:
                at[k] = len(rows)
                rows.append(np.bitwise_xor.reduce(np.frombuffer(bits[k], np.uint64).reshape(-1, least // 8), axis=0))
        rows = np.array(rows)
        for a, b, equal in ((one, two, True), (two, one, False)):
            a, b = a[width[a] == least], b[width[b] >= least if equal else width[b] > least]
            a, b = a[np.argsort(n[a], kind="stable")], b[np.argsort(n[b], kind="stable")]
            for first in range(0, len(a), COMPARED_ROWS):
                x = a[first:first + COMPARED_ROWS]
                low, high = np.searchsorted(n[b], [-(-percent * n[x[0]] // 100), 100 * n[x[-1]] // percent + 1])
                for start in range(low, high, GATHERED_SETS):
                    y = b[start:min(high, start + GATHERED_SETS)]
                    differ = np.zeros((len(x), len(y)), np.int64)
                    for word in range(least // 8):
                        differ += np.bitwise_count(rows[at[x], word][:, None] ^ rows[at[y], word])
                    near = ((component[x, None] != component[y]) & (100 * np.minimum(n[x, None], n[y]) >= percent * np.maximum(n[x, None], n[y]))
                            & ((100 + percent) * differ <= (100 - percent) * (n[x, None] + n[y])))
                    i, j = np.nonzero(near)
                    if len(i):
                        yield x[i], y[j], differ[i, j] / (n[x[i]] + n[y[j]])


def nearest_pairs(component: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, bool]:
    """All of ``pairs`` (members, members, distances) if they are no more than
    the members, and whether some are left out.  Of more, each member keeps the
    nearest one, and the nearest one with the largest component."""
    names, times = np.unique(component, return_counts=True)
    largest = component == names[times.argmax()]
    least, other = np.full((2, len(component)), np.inf), np.zeros((2, len(component)), np.int64)
    few, count = [], 0
    for x, y, distance in pairs:
        count += len(x)
        if count <= len(component):
            few.append(np.stack([x, y]))
        for a, b in ((x, y), (y, x)):
            for kind, fits in enumerate((slice(None), largest[b])):
                one, two, far = a[fits], b[fits], distance[fits]
                order = np.lexsort((far, one))
                order = order[np.concatenate([[True], np.diff(one[order]) != 0])[:len(order)]]
                order = order[far[order] < least[kind, one[order]]]
                least[kind, one[order]], other[kind, one[order]] = far[order], two[order]
    if count <= len(component):
        return np.hstack([np.zeros((2, 0), np.int64), *few]), False
    kind, member = np.nonzero(np.isfinite(least))
    return np.stack([member, other[kind, member]]), True


def _close_members(percent: int, every: bool):
    """Pairs of sets in one part of a gathering, or one of each of two parts,
    that may be linked; not ``every`` one where they are many."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, crowded = [np.zeros((2, 0), np.int64)], [np.zeros(0, np.int64)]
            for k in range(len(batch)):
                members = batch.column("members")[k].values
                sets, component, n, part = (members.field(c).to_numpy() for c in ("set", "component", "n", "part"))
                one, two = (np.flatnonzero(part == batch.column(side)[k].as_py()) for side in ("one", "two"))
                pairs = _pairs_and_distances(n, component, members.field("bits").to_pylist(), one, two, percent)
                if every:
                    found += [np.sort([sets[x], sets[y]], axis=0) for x, y, _ in pairs]
                else:
                    (x, y), more = nearest_pairs(component, pairs)
                    found.append(np.sort([sets[x], sets[y]], axis=0))
                    crowded.append(np.full(int(more), batch.column("leader")[k].as_py()))
            # A row without a pair names a gathering that has more of them.
            (a, b), more = np.hstack(found), np.concatenate(crowded).astype(np.int64)
            none = pa.nulls(len(more), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([pa.array(a), none]), pa.concat_arrays([pa.array(b), none]),
                                              pa.concat_arrays([pa.nulls(len(a), pa.int64()), pa.array(more)])], ["set_a", "set_b", "crowded"])
    return step


def _close_sets(shared: DataFrame, parts: DataFrame, percent: int, every: bool) -> DataFrame:
    """Pairs of sets in different components that share a prefix token and may
    be linked: set_a, set_b.  Unless ``every`` pair is asked for, a gathering
    with more pairs than sets gives the nearest ones, and a row with its leader
    as ``crowded``.

    Sets gather by the leader of a token that they share: those with a passage
    in common meet there once, not once for each of its tokens.  A gathering with
    sets of one component only is done; a large one is dealt out in parts.
    """
    own = shared.select("leader", "set").distinct().join(parts.select("set", "component"), "set")
    sizes = (own.groupBy("leader").agg(F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
                .where("low < high").select("leader", F.ceil(F.col("size") / GATHERED_SETS).cast("int").alias("parts")))
    dealt = (own.join(sizes, "leader").join(parts.select("set", "n", "bits"), "set").withColumn("part", F.expr("int(pmod(xxhash64(set), parts))"))
                .withColumn("with", F.explode(F.expr("sequence(0, parts - 1)")))
                .select("leader", F.least("part", "with").alias("one"), F.greatest("part", "with").alias("two"),
                        F.struct("set", "component", "n", "part", "bits").alias("member")))
    return (dealt.groupBy("leader", "one", "two").agg(F.collect_list("member").alias("members")).select("leader", "one", "two", "members")
                 .mapInArrow(_close_members(percent, every), "set_a long, set_b long, crowded long").distinct())


def link_similar(documents: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """Connect documents whose sets of ``words_each``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100.

    Words are separated by ASCII white space and A-Z is lower-cased.  A text
    of fewer words has its whole word sequence as the only shingle.  Returns
    one row per document row: doc_id, n_shingles (distinct) and component_id,
    the smallest doc_id reachable by links, its own included; also text_key
    (xxhash64 of the text) and component, a number for each connected group
    (null without shingles).  A null or
    blank text has no shingles and is linked with nothing.  Rows that share
    an id are compared as separate documents; a row without an id takes the
    smallest id of its component, if any has one.
    """
    documents = id_and_text(documents)
    frequent = _frequent_tokens(documents, words_each)
    prefixed = stored(_prefixes(documents, words_each, percent, frequent), "shingles")
    # One row stands for each set, however many copies it has.
    sets = (prefixed.where("n_shingles > 0").groupBy("set")
                    .agg(F.min("doc_id").alias("doc_id"), F.min(F.struct("doc_id", "text_key")).alias("row"),
                         F.min("n_shingles").alias("n")))
    tokens = prefixed.where("n_shingles > 0").select("set", "doc_id", "rare", F.posexplode("prefix").alias("place", "token"))
    salt = F.when(F.col("place") >= F.col("rare"), 1 + F.pmod(F.xxhash64("doc_id", "set"), F.lit(SALTS))).otherwise(0)
    met = Window.partitionBy("token", "salt")
    shared = (tokens.select("token", "set", salt.cast("int").alias("salt"))
                    .withColumn("leader", F.min("set").over(met)).withColumn("last", F.max("set").over(met))
                    .where("leader < last or salt > 0").select("token", "set", "leader", (F.col("salt") > 0).alias("often")))
    shared = stored(shared, "shared-tokens")

    # The parts of a frequent token's sets gather around one set as well.
    top = shared.where("often").groupBy("token").agg(F.min("leader").alias("top"))
    shared = shared.join(top, "token", "left").select("set", F.coalesce("top", "leader").alias("leader"))
    own = shared.groupBy("set").agg(F.min("leader").alias("leader"))
    parts = own.groupBy("leader").agg(F.ceil(F.count("*") / GROUP_SETS).cast("long").alias("parts"))
    group = F.expr("xxhash64(leader, part)").alias("group")
    own = stored(own.join(parts, "leader").withColumn("part", F.expr("pmod(xxhash64(set), parts)")).select("set", "leader", group), "groups")
    centres = parts.select(F.col("leader").alias("set"), "leader", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"))
    placed = (own.withColumn("home", F.lit(True)).unionByName(centres.select("set", "leader", group, F.lit(False).alias("home")))
                 .groupBy("set", "leader", "group").agg(F.max("home").alias("home")))
    placed = placed.join(sets, "set").groupBy("row", "set").agg(F.collect_list(F.struct("group", "leader", "home")).alias("groups"))
    row = F.struct("doc_id", F.xxhash64("text").alias("text_key"))
    texts = documents.select(F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text_key"), row.alias("its_row"), "text")
    here = placed.select(F.coalesce("row.doc_id", F.lit(0)).alias("id"), "row.text_key", "row", "set", "groups")
    members = (texts.join(here, ["id", "text_key"]).where(F.col("its_row").eqNullSafe(F.col("row")))
                    .select("set", "text", F.explode("groups").alias("g")).select("g.*", "set", "text"))
    groups = stored(members.groupBy("group", "leader").agg(F.collect_list(F.struct("set", "text", "home")).alias("members")), "group-texts")
    within = stored(groups.mapInArrow(_compare_within(words_each, percent), "src long, dst long"), "links")
    first = connected_components(own.select(F.col("set").alias("id")), within)

    bits = prefixed.where("n_shingles > 0").groupBy("set").agg(F.min("n_shingles").alias("n"), F.min("bits").alias("bits"))
    texts = groups.select(F.explode("members").alias("m")).where("m.home").select("m.set", "m.text")
    side = lambda k: texts.select(F.col("set").alias(f"set_{k}"), F.col("text").alias(f"text_{k}"))
    linked, links = first, within
    # Many similar sets are joined by their nearest pairs first; then few pairs are left to compare.
    for every in (False, True):
        parts = stored(own.select("set").join(linked.withColumnRenamed("id", "set"), "set").join(bits, "set"), "components")
        pairs = stored(_close_sets(shared, parts, percent, every), "close-sets")
        apart = (pairs.where("crowded is null").join(side("a"), "set_a").join(side("b"), "set_b").select("set_a", "set_b", "text_a", "text_b")
                      .mapInArrow(_compare_pairs(words_each, percent), "src long, dst long"))
        links = links.unionByName(stored(apart, "links-apart"))
        linked = connected_components(own.select(F.col("set").alias("id")), links)
        crowded = pairs.where("crowded is not null").select(F.col("crowded").alias("leader")).distinct()
        if crowded.isEmpty():
            break
        shared = shared.join(crowded, "leader", "left_semi")

    member = sets.select("set", "doc_id").join(linked.withColumnRenamed("id", "set"), "set")
    least = member.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = member.join(least, "component").select("set", "component", "component_id")
    alone = sets.select("set", F.col("doc_id").alias("least_id"))
    return (prefixed.select("doc_id", "text_key", "n_shingles", "set").join(alone, "set", "left").join(named, "set", "left")
                    .select("doc_id", "n_shingles", F.coalesce("component_id", "least_id", "doc_id").alias("component_id"),
                            "text_key", F.coalesce("component", "set").alias("component")))


def one_of_each(documents: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group that link_similar connects,
    the one with the smallest doc_id, and all columns.

    Texts without words stay.  Rows with the same id and text count as one;
    rows without an id stay only where their group has none with one."""
    linked = link_similar(documents, words_each, percent)
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key").alias("first")
    kept = linked.where("component is not null").groupBy("component").agg(F.min(first).alias("first")).select("first.doc_id", "first.text_key")
    kept = kept.unionByName(linked.where("component is null").select("doc_id", "text_key")).distinct()
    row = documents.select(F.struct(*documents.columns).alias("row"), F.col("doc_id").cast("long").alias("id"),
                           F.xxhash64(F.col("text").cast("string")).alias("key"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key"))
    return row.join(kept, same, "left_semi").dropDuplicates(["id", "key"]).select("row.*")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of the documents table linked at 85 % of four-word shingles."""
    linked = link_similar(read_table(spark, folder, "documents"), words_each=4, percent=85)
    return linked.select("doc_id", "n_shingles", "component_id")
