"""Similarity join of documents on their sets of word n-grams.

The sets form a sparse matrix of documents by n-grams.  Its product with its own
transpose holds the overlap of every two documents, but only overlaps above a
bound given by the two sizes matter.  Three steps keep the product small:

* Each document offers its rarest n-grams as keys, one more than a linked document may lack.
  Linked documents then have a key in common, and passages that many documents share are no keys.
* Documents with a common key are compared by sketches, which count n-grams by hash.
  Two sketches differ by no more than the sets do, so no link is lost, while
  unrelated documents are told apart.
* Documents connected by close sketches are multiplied in tiles of bounded size.  A tile adds
  up overlap counts column block by column block and drops pairs that can no longer
  reach the bound.  It returns a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.components import connected_components
from rollcall.llm.shared import WORD_BREAKS, Scratch, likely_matches, small_batches

# A tile of the product holds at most about so many documents and n-grams a side.
TILE_DOCUMENTS = 1024
TILE_NGRAMS = 500_000
# Columns multiplied at a time.
COLUMNS = 1024
# Words whose n-grams are made at a time.
WORDS_AT_A_TIME = 300_000
# Words hashed at a time.
WORDS_HASHED = 100_000
# N-grams are counted by hash, in so many counters, which are gathered in chunks.
COUNTERS = 1 << 20
CHUNK = 4096
# Counters of the smallest sketch.
LEAST_SKETCH = 16
# Tiles of at most so many sets are compared together, and so many counters at a time.
SMALL_TILE = 64
COUNTERS_AT_A_TIME = 1 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that sums and remainders of them are evenly spread."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# A number for each byte of a word, whatever the case of A-Z; none for the bytes between words.
_IS_BREAK = np.isin(np.arange(256), list(WORD_BREAKS.encode()))
_BYTES = np.arange(256, dtype=np.uint64)
_BYTES[ord("A") : ord("Z") + 1] += np.uint64(32)
_BYTES = np.where(_IS_BREAK, np.uint64(0), _mix(_BYTES + np.uint64(1)))


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of several texts, A-Z lower-cased, and the number of each text's words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~_IS_BREAK[content]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    # A text's first word also starts where the text before it ends within a word.
    first = offsets[:-1][np.diff(offsets) > 0]
    starts[first] = inside[first]
    starts = np.flatnonzero(starts)
    hashes = np.zeros(len(starts), np.uint64)
    for k in range(0, len(starts), WORDS_HASHED):
        begins = starts[k : k + WORDS_HASHED]
        end = starts[k + WORDS_HASHED] if k + WORDS_HASHED < len(starts) else len(content)
        lengths = np.diff(begins, append=end)
        place = np.arange(begins[0], end) - np.repeat(begins, lengths)
        factors = _mix(np.arange(1, lengths.max() + 1, dtype=np.uint64)) | np.uint64(1)
        hashes[k : k + WORDS_HASHED] = np.add.reduceat(_BYTES[content[begins[0] : end]] * factors[place], begins - begins[0])
    return hashes, np.diff(np.searchsorted(starts, offsets))


def _ngrams(words: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of texts laid end to end as 64-bit hashes, and the text of each; fewer than n words form one."""
    owner = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))
    after = np.concatenate([words, np.zeros(n, np.uint64)])
    grams = np.zeros(len(words), np.uint64)
    for k in range(n):
        grams = _mix(grams * np.uint64(0x9E3779B97F4A7C15) + np.where(left > k, after[k : k + len(words)], np.uint64(0)))
    starts = left >= np.minimum(counts, n)[owner]
    return grams[starts], owner[starts]


def _distinct_ngrams(words: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of texts laid end to end, and the number of each text's."""
    grams, owner = _ngrams(words, counts, n)
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new].view(np.int64), np.bincount(owner[new], minlength=len(counts))


def _as_lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), values)


def _word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with the hashes and numbers of the words of their last column, about ``WORDS_AT_A_TIME`` words at a time."""
    for batch in batches:
        words, counts = _word_hashes(batch.column(batch.num_columns - 1))
        offsets = np.concatenate([[0], np.cumsum(counts)])
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + WORDS_AT_A_TIME, "right")) - 1)
            yield batch.slice(begin, end - begin), words[offsets[begin] : offsets[end]], counts[begin:end]
            begin = end


def _ngram_batches(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Put the distinct n-grams in place of the text in the last column."""
    for batch, words, counts in _word_batches(batches):
        grams = _as_lists(*_distinct_ngrams(words, counts, n))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], grams], [*batch.schema.names[:-1], "grams"])


def _set_keys(mixed: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A key of each set, whatever the order of its members."""
    keys = np.zeros(len(sizes), np.uint64)
    if len(mixed):
        keys[sizes > 0] = np.add.reduceat(mixed, (np.cumsum(sizes) - sizes)[sizes > 0])
    return keys


def _counted(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """How many n-grams fall to each counter, in chunks of counters."""
    counts = np.zeros(COUNTERS, np.int64)
    for _, words, lengths in _word_batches(batches):
        mixed = _mix(_ngrams(words, lengths, n)[0])
        counts += np.bincount((mixed % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    for k in np.flatnonzero(counts.reshape(-1, CHUNK).any(1)):
        yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([counts[k * CHUNK : (k + 1) * CHUNK]])], ["chunk", "counts"])


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of each chunk's counts."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            sums[chunk] = sums.get(chunk, 0) + np.asarray(counts.values)
    for chunk, counts in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([counts])], ["chunk", "counts"])


def ngram_ranks(docs: DataFrame, n: int) -> np.ndarray:
    """For each counter, how common its n-grams are: doublings above the median counter.

    All documents are counted.  The result has a fixed size.
    """
    schema = "chunk bigint, counts array<bigint>"
    counted = docs.select("text").mapInArrow(lambda batches: _counted(batches, n), schema)
    with small_batches(docs.sparkSession):
        found = counted.repartition("chunk").mapInArrow(_summed, schema).toArrow()
    counts = np.zeros((COUNTERS // CHUNK, CHUNK), np.int64)
    for chunk, values in zip(found["chunk"].to_pylist(), found["counts"], strict=True):
        counts[chunk] = np.asarray(values.values)
    return np.log2(np.maximum(counts.ravel() / max(np.median(counts), 1), 1)).astype(np.uint8)


def _rare_keys(mixed: np.ndarray, sizes: np.ndarray, ranks: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of sets laid end to end, and the number of keys of each set.

    A key is an n-gram's hash below its rank, so keys sort from rare to common, in the same order for all sets.
    """
    keys = (ranks[(mixed % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64) << np.uint64(57)) | (mixed >> np.uint64(7))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((keys, owner))
    place = np.arange(len(keys)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    # A linked set holds at least ``percent`` per cent of this one.
    counts = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)
    return keys[order][place < counts[owner]].view(np.int64), counts


def _sketches(mixed: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sketches of sets laid end to end, and the length of each: a power of two, from a sixteenth to an eighth of large sets."""
    lengths = np.maximum(1 << np.maximum(np.log2(np.maximum(sizes, 1)).astype(np.int64) - 3, 0), LEAST_SKETCH)
    first = np.cumsum(lengths) - lengths
    # Higher bits than those that choose a key's counter.
    place = ((mixed >> np.uint64(24)) & np.repeat(lengths - 1, sizes).astype(np.uint64)).astype(np.int64)
    counts = np.bincount(np.repeat(first, sizes) + place, minlength=int(lengths.sum()))
    # Where counts stop at the largest byte, sketches only differ less.
    return np.minimum(counts, 127).astype(np.int8), lengths


def _profile_batches(batches: Iterator[pa.RecordBatch], n: int, ranks: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in _ngram_batches(batches, n):
        ids, lists = batch.columns
        sizes = np.diff(np.asarray(lists.offsets)).astype(np.int64)
        mixed = _mix(np.asarray(lists.values).view(np.uint64))
        held = [_as_lists(*found) for found in (_rare_keys(mixed, sizes, ranks, percent), _sketches(mixed, sizes))]
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(sizes), pa.array(_set_keys(mixed, sizes).view(np.int64)), *held],
            ["doc_id", "n_grams", "set_key", "keys", "sketch"],
        )


def may_link(size: int | np.ndarray, sketch: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, percent: int) -> np.ndarray:
    """Which of several sets, with sketches of one length, may be linked with a set; false only for those that are not.

    Given several sets on either side, each is compared with the one at its place.
    """
    sketch = np.atleast_2d(sketch)
    length = min(sketch.shape[1], sketches.shape[1])
    one, other = (s.reshape(len(s), -1, length).sum(1) for s in (sketch, sketches))
    return (100 + percent) * np.abs(one - other).sum(1) <= (100 - percent) * (size + sizes)


def _close_rows(sizes: np.ndarray, sketches: pa.ListArray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Which sets, given by their rows a and b, may be linked."""
    offsets, values = np.asarray(sketches.offsets).astype(np.int64), np.asarray(sketches.values)
    lengths = np.diff(offsets)
    close = (100 + percent) * np.abs(sizes[a] - sizes[b]) <= (100 - percent) * (sizes[a] + sizes[b])
    left = np.flatnonzero(close)
    kinds = (lengths[a[left]] << 32) + lengths[b[left]]
    for kind in np.unique(kinds):
        alike = left[kinds == kind]
        widths = [np.arange(lengths[rows[alike[0]]]) for rows in (a, b)]
        step = max(COUNTERS_AT_A_TIME // max(map(len, widths)), 1)
        for k in range(0, len(alike), step):
            some = alike[k : k + step]
            one, other = (values[offsets[rows[some], None] + width] for rows, width in zip((a, b), widths, strict=True))
            close[some] = may_link(sizes[a[some]], one, sizes[b[some]], other, percent)
    return close


def _close_pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b) whose sketches are close."""
    for batch in batches:
        sizes = np.concatenate([np.asarray(batch.column(k)) for k in (2, 3)])
        rows = np.arange(batch.num_rows)
        close = _close_rows(sizes, pa.concat_arrays([batch.column(4), batch.column(5)]), rows, rows + len(rows), percent)
        yield batch.select([0, 1]).filter(pa.array(close))


def _close_in_tile(tile: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the sets of a large tile whose sketches are close."""
    nodes, part, sizes = (np.asarray(tile[name]) for name in ("set_key", "part", "n_grams"))
    sketches = [np.asarray(s.values) for s in tile["sketch"]]
    left, right = (np.flatnonzero(part == tile[name][0].as_py()) for name in ("tile_row", "tile_column"))
    lengths = np.array([len(s) for s in sketches])
    close = np.zeros((len(left), len(right)), bool)
    for length in np.unique(lengths[right]):
        at = np.flatnonzero(lengths[right] == length)
        stacked = np.stack([sketches[k] for k in right[at]])
        for row, k in enumerate(left):
            close[row, at] = may_link(sizes[k], sketches[k], sizes[right[at]], stacked, percent)
    return spanning_links(close, nodes[left], nodes[right])


def _close_in_tiles(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links that connect the sets of each tile whose sketches are close and that are not connected yet."""
    for tiles in complete_tiles(batches, 3):
        starts = _tile_starts(tiles, 3)
        counts = np.diff(starts, append=len(tiles))
        tile = np.repeat(np.arange(len(starts)), counts)
        nodes, sizes, component = (np.asarray(tiles[name]) for name in ("set_key", "n_grams", "component"))
        sketches = tiles["sketch"].combine_chunks()
        found = []
        small = counts <= SMALL_TILE
        for step in range(1, int(counts[small].max(initial=0))):
            a = np.flatnonzero((tile[step:] == tile[:-step]) & small[tile[step:]] & (component[step:] != component[:-step]))
            close = _close_rows(sizes, sketches, a, a + step, percent)
            found.append((nodes[a[close]], nodes[a[close] + step]))
        for begin, count in zip(starts[~small], counts[~small], strict=True):
            found.append(_close_in_tile(tiles.slice(begin, count), percent))
        links = np.unique(np.concatenate([np.zeros((2, 0), np.int64), *map(np.stack, found)], 1), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], ["a", "b"])


def linked_sets(
    left: list[np.ndarray], right: list[np.ndarray], percent: int
) -> np.ndarray:
    """Which sets of ``left`` and ``right`` share at least ``percent`` per cent of their union."""
    sizes = [np.array([len(x) for x in side], np.int64) for side in (left, right)]
    needed = -(-percent * np.add.outer(*sizes) // (100 + percent))
    alive = needed <= np.minimum.outer(*sizes)
    columns, place = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    cut = int(sizes[0].sum())
    rows = [np.repeat(np.arange(len(s)), s) for s in sizes]
    places = [place[:cut], place[cut:]]
    common = np.zeros(len(columns), bool)
    common[places[0]] = True
    on_right = np.zeros(len(columns), bool)
    on_right[places[1]] = True
    common &= on_right
    number = np.cumsum(common) - 1
    sides = []
    for row, at in zip(rows, places, strict=True):
        keep = common[at]
        row, at = row[keep], number[at[keep]]
        order = np.argsort(at, kind="stable")
        sides.append((row[order], at[order]))
    left_over = [np.bincount(row, minlength=len(s)) for (row, _), s in zip(sides, sizes, strict=True)]
    overlap = np.zeros(alive.shape, np.float32)
    for start in range(0, int(common.sum()), COLUMNS):
        alive &= overlap + np.minimum.outer(*left_over) >= needed
        if not alive.any():
            break
        blocks = []
        for (row, at), s, rest in zip(sides, sizes, left_over, strict=True):
            a, b = np.searchsorted(at, [start, start + COLUMNS])
            block = np.zeros((len(s), COLUMNS), np.float32)
            block[row[a:b], at[a:b] - start] = 1
            rest -= np.bincount(row[a:b], minlength=len(s))
            blocks.append(block)
        overlap += blocks[0] @ blocks[1].T
    return alive & (overlap >= needed)


def spanning_links(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as the matrix ``linked`` does, one for each node at most."""
    top = np.iinfo(np.int64).max
    of_left, of_right = left.copy(), right.copy()
    while True:
        to_left = np.minimum(of_left, np.where(linked, of_right, top).min(1, initial=top))
        to_right = np.minimum(of_right, np.where(linked, to_left[:, None], top).min(0, initial=top))
        if (to_left == of_left).all() and (to_right == of_right).all():
            break
        of_left, of_right = to_left, to_right
    nodes, roots = np.concatenate([left, right]), np.concatenate([of_left, of_right])
    return nodes[nodes != roots], roots[nodes != roots]


def _tile_starts(rows: pa.RecordBatch | pa.Table, keys: int) -> np.ndarray:
    """Where the first ``keys`` columns change, the first row included."""
    columns = np.stack([np.asarray(rows.column(k)) for k in range(keys)])
    return np.concatenate([[0], np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(0)) + 1])


def complete_tiles(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The rows of one or more whole tiles at a time, from batches sorted by their first ``keys`` columns."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        first, last = (tuple(batch.column(k)[at].as_py() for k in range(keys)) for at in (0, batch.num_rows - 1))
        cut = int(_tile_starts(batch, keys)[-1])
        if cut or (held and first != current):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        current = last
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def by_tile(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The rows of each tile, from batches sorted by their first ``keys`` columns."""
    for tiles in complete_tiles(batches, keys):
        starts = _tile_starts(tiles, keys).tolist()
        for a, b in zip(starts, [*starts[1:], len(tiles)], strict=True):
            yield tiles.slice(a, b - a)


def _product_batches(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for tile in by_tile(batches, 3):
        tile = tile.combine_chunks()
        lists = tile["grams"].combine_chunks()
        offsets, values = np.asarray(lists.offsets), np.asarray(lists.values)
        sets = [values[a:b] for a, b in zip(offsets, offsets[1:], strict=False)]
        nodes, part = np.asarray(tile["set_key"]), np.asarray(tile["part"])
        first, second = tile["tile_row"][0].as_py(), tile["tile_column"][0].as_py()
        # A repeated doc_id also brings texts other than the one that the key stands for.
        own = _set_keys(_mix(values[offsets[0] : offsets[-1]].view(np.uint64)), np.diff(offsets)).view(np.int64) == nodes
        sides = [np.flatnonzero(own & (part == k)) for k in (first, second)]
        if len(sides[0]) and len(sides[1]):
            linked = linked_sets([sets[k] for k in sides[0]], [sets[k] for k in sides[1]], percent)
            a, b = spanning_links(linked, nodes[sides[0]], nodes[sides[1]])
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def into_tiles(members: DataFrame, group: str, node: str, parts: Column) -> DataFrame:
    """Deal the members of each group into parts and send each part to every tile that it takes part in."""
    dealt = members.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64(node, F.lit(7)), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.select(
        group, F.least("part", "other").alias("tile_row"), F.greatest("part", "other").alias("tile_column"), "part",
        *[c for c in members.columns if c != group],
    )


def _close_sets(sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Links (a, b) that connect all sets with a common key and close sketches."""
    # Dealt by key once, for counting and for joining.
    keys = sets.select("set_key", F.explode("keys").alias("key")).where("key is not null and set_key is not null").repartition("key")
    shared = keys.groupBy("key").agg(F.min("set_key").alias("first"), F.count("*").alias("n")).where("n > 1")
    # The first set of each key is compared with all others.
    others = scratch.write(keys.join(shared, "key").where("set_key != first").select("key", "set_key", "first", "n"))
    sketches = sets.select("set_key", "n_grams", "sketch")
    pairs = (
        others.select(F.col("set_key").alias("a"), F.col("first").alias("b")).distinct()
        .join(sketches.toDF("a", "size_a", "sketch_a"), "a")
        .join(sketches.toDF("b", "size_b", "sketch_b"), "b")
        .select("a", "b", "size_a", "size_b", "sketch_a", "sketch_b")
    )
    close = scratch.write(pairs.mapInArrow(lambda batches: _close_pairs(batches, percent), "a bigint, b bigint"))

    # What is left are keys whose other sets are not connected yet.
    found = connected_components(close, scratch).withColumnRenamed("node", "set_key")
    placed = others.where("n > 2").join(found, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    open_keys = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    left = placed.join(open_keys, "key", "left_semi").select("key", "set_key", "n", "component").join(sketches, "set_key")
    tiles = into_tiles(left, "key", "set_key", F.ceil(F.col("n") / TILE_DOCUMENTS).cast("int")).drop("n")
    rest = (
        tiles.repartition("key", "tile_row", "tile_column")
        .sortWithinPartitions("key", "tile_row", "tile_column")
        .mapInArrow(lambda batches: _close_in_tiles(batches, percent), "a bigint, b bigint")
    )
    return close.union(rest)


def near_duplicate_groups(docs: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text).

    Two documents are linked when their sets of distinct word n-grams share at
    least ``percent`` per cent of their union; component_id is the smallest doc_id
    that links lead to, the document's own included.  Documents with equal sets are
    compared once.  Sets and n-grams are told apart by 64-bit hashes.

    A null or wordless text has an empty set and is linked with nothing.  Rows that
    repeat a doc_id each get a row of their own, by their own text.  Other
    columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    docs = docs.select("doc_id", "text")
    ranks = spark.sparkContext.broadcast(ngram_ranks(docs, n))
    profile = scratch.write(
        docs.mapInArrow(
            lambda batches: _profile_batches(batches, n, ranks.value, percent),
            "doc_id bigint, n_grams bigint, set_key bigint, keys array<bigint>, sketch array<tinyint>",
        )
    )
    sets = scratch.write(
        profile.where("n_grams > 0")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("first_id"), *[F.any_value(c).alias(c) for c in ("n_grams", "keys", "sketch")])
    )
    # The keys are most of both tables; only one copy of them stays on disk.
    keyed, profile = profile, scratch.write(profile.drop("keys", "sketch"))
    scratch.drop(keyed)
    groups = connected_components(_close_sets(sets, percent, scratch), scratch)
    groups = groups.select(F.col("node").alias("set_key"), F.col("component").alias("group"))

    members = sets.drop("keys", "sketch").join(groups, "set_key")
    sizes = members.groupBy("group").agg(F.count("*").alias("documents"), F.sum("n_grams").alias("ngrams"))
    parts = F.ceil(F.greatest(F.col("documents") / TILE_DOCUMENTS, F.col("ngrams") / TILE_NGRAMS)).cast("int")
    members = scratch.write(members.join(sizes, "group"))
    members = members.withColumnRenamed("first_id", "doc_id")
    texts = likely_matches(docs, members, "doc_id").join(members, "doc_id")
    grams = texts.select("group", "set_key", "documents", "ngrams", "text").mapInArrow(
        lambda batches: _ngram_batches(batches, n), "group bigint, set_key bigint, documents bigint, ngrams bigint, grams array<bigint>"
    )
    tiles = into_tiles(grams, "group", "set_key", parts).drop("documents", "ngrams")
    links = (
        tiles.repartition("group", "tile_row", "tile_column")
        .sortWithinPartitions("group", "tile_row", "tile_column")
        .mapInArrow(lambda batches: _product_batches(batches, percent), "a bigint, b bigint")
    )
    found = connected_components(links, scratch)
    roots = sets.select("set_key", "first_id").join(found.withColumnRenamed("node", "set_key"), "set_key", "left")
    roots = roots.withColumn("component", F.coalesce("component", "set_key"))
    lowest = roots.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = roots.join(lowest, "component").select("set_key", "component_id")
    return profile.join(named, "set_key", "left").select(
        "doc_id",
        F.col("n_grams").alias("n_shingles"),
        F.when(F.col("n_grams") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def one_of_each_group(docs: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """``docs`` without near duplicates: of each group, the document with the smallest doc_id stays.

    Rows equal in doc_id and text count once; a document without a doc_id is kept.
    """
    groups = near_duplicate_groups(docs, n, percent)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("kept_id")).distinct()
    named = docs.join(kept, F.col("doc_id") == F.col("kept_id"), "left_semi").dropDuplicates(["doc_id", "text"])
    return named.union(docs.where("doc_id is null"))
