"""Removal of byte strings that an earlier document already holds, by depth-limited sorting of suffixes.

Suffixes need ordering only through their first ``depth`` bytes: those that are
still equal then are exactly the repeated strings. The first digit of the sort is
the string's anchor, the 16 bytes in it with the smallest hash, since equal
strings have equal anchors and neighbouring strings mostly share one. It deals
the suffixes out over the cluster; the digits after it are eight bytes each and
are sorted within a task. An anchor that occurs in one document only ends the
sort for all its suffixes at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.common import hash_bitmap, in_bitmap, small_batches, stored

_GRAM = 16
_PIECE_BITS = 20
_LAST = np.iinfo(np.int64).max


def _eights(data: np.ndarray, offset: int, count: int) -> np.ndarray:
    """The eight bytes from each of ``count`` neighbouring positions on, as numbers."""
    return np.ndarray((count,), "<u8", data, offset, (1,))


def anchor_runs(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring ``depth``-byte strings that share an anchor: start, number of strings, anchor hash."""
    starts, counts, hashes = [], [], []
    step = (1 << _PIECE_BITS) - depth
    for begin in range(0, len(data) - depth + 1, step):
        part = data[begin : begin + step + depth - 1]
        grams = len(part) - _GRAM + 1
        mixed = _eights(part, 0, grams) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        mixed += _eights(part, 8, grams)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(32)
        # the position in the low bits makes the smallest value name its place, leftmost first
        place = np.uint64((1 << _PIECE_BITS) - 1)
        least = (mixed & ~place) | np.arange(grams, dtype=np.uint64)
        width, wanted = 1, depth - _GRAM + 1
        while width < wanted:
            shift = min(width, wanted - width)
            least = np.minimum(least[:-shift], least[shift:])
            width += shift
        anchors = (least & place).astype(np.int64)
        first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
        starts.append(first + begin)
        counts.append(np.diff(np.r_[first, len(anchors)]))
        hashes.append(mixed[anchors[first]])
    if not starts:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(starts), np.concatenate(counts), np.concatenate(hashes)


def join_repeats(data: np.ndarray, runs: tuple[np.ndarray, np.ndarray, np.ndarray], depth: int) -> tuple[np.ndarray, ...]:
    """:func:`anchor_runs` with each stretch of neighbouring runs of equal bytes as one: start, strings, hash, last start.

    In padding, every few bytes begin another run with the same bytes. The runs
    of a stretch overlap, as a run has fewer strings than a string has bytes.
    """
    starts, counts, hashes = runs
    same = np.zeros(len(starts), bool)  # as the run before it
    alike = (hashes[1:] == hashes[:-1]) & (counts[1:] == counts[:-1])
    edges = np.flatnonzero(np.diff(np.r_[False, alike, False]))
    for begin, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        # runs begin to end have one hash and one number of strings
        step, low = int(counts[begin]), int(starts[begin])
        high = int(starts[end]) + step + depth - 1
        differing = np.r_[0, np.cumsum(data[low : high - step] != data[low + step : high])]
        at = starts[begin:end] - low
        same[begin + 1 : end + 1] = differing[at + step + depth - 1] == differing[at]
    first = np.flatnonzero(~same)
    last = np.r_[first[1:], len(starts)][: len(first)] - 1
    return starts[first], counts[first], hashes[first], starts[last]


def _slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Bitmap slots of anchor hashes, which are minima and must be spread out again first."""
    return (hashes * np.uint64(0x94D049BB133111EB) >> np.uint64(64 - bits)).astype(np.uint32)


def repeated_anchors(docs: DataFrame, depth: int, filter_bits: int) -> np.ndarray:
    """A bitmap of ``2**filter_bits`` slots: set where anchors of two or more documents fall.

    Anchors in unset slots occur in one document only. The bitmap has a fixed
    size whatever the corpus; with more anchors more slots are set by chance,
    which costs work but never loses a repeat.
    """
    low_bits = filter_bits - 10

    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [np.empty(0, np.uint32)], 0

        def packed() -> pd.DataFrame:
            found, times = np.unique(np.concatenate(held), return_counts=True)
            rows = []
            for once in (True, False):
                of = found[(times == 1) == once]
                cut = np.searchsorted(of, np.arange(1025, dtype=np.uint64) << np.uint64(low_bits))
                rows += [(b, once, of[i:j].tobytes()) for b, (i, j) in enumerate(zip(cut[:-1], cut[1:])) if i < j]
            return pd.DataFrame(rows, columns=["bucket", "once", "slots"])

        for batch in batches:
            for text in batch["text"]:
                if text:
                    hashes = anchor_runs(np.frombuffer(text.encode(), np.uint8), depth)[2]
                    held.append(np.unique(_slots(hashes, filter_bits)))
                    n += len(held[-1])
            if n > 2_000_000:
                yield packed()
                held, n = [np.empty(0, np.uint32)], 0
        yield packed()

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket, seen = None, np.empty(0, np.uint8)

        def done() -> pd.DataFrame:
            return pd.DataFrame({"bucket": [bucket], "bits": [np.packbits(seen > 1).tobytes()]})

        for batch in batches:
            for at, once, blob in zip(batch["bucket"], batch["once"], batch["slots"]):
                if at != bucket:
                    if bucket is not None:
                        yield done()
                    bucket, seen = at, np.zeros(1 << low_bits, np.uint8)
                places = np.frombuffer(blob, np.uint32) & np.uint32((1 << low_bits) - 1)
                seen[places] = np.minimum(seen[places] + (1 if once else 2), 2)
        if bucket is not None:
            yield done()

    found = (
        docs.select("text")
        .mapInPandas(slots, "bucket int, once boolean, slots binary")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInPandas(merged, "bucket int, bits binary")
    )
    bitmap = np.zeros((1024, 1 << (low_bits - 3)), np.uint8)
    for row in found.toLocalIterator():
        bitmap[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.reshape(-1)


def equal_strings(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings at ``starts`` within their ``groups``, most significant eight bytes first.

    Strings that have become alone in their group leave after each digit.
    Returns the places in ``starts`` that remain after ``depth`` bytes, in order,
    and where each group of equal strings begins among them.
    """
    left, first = np.arange(len(starts)), np.empty(0, np.int64)
    for offset in [*range(0, depth - 8, 8), depth - 8]:
        digit = _eights(data, 0, len(data) - 7)[starts[left] + offset]
        order = np.lexsort((digit, groups))
        left, digit, groups = left[order], digit[order], groups[order]
        new = np.r_[True, (digit[1:] != digit[:-1]) | (groups[1:] != groups[:-1])][: len(left)]
        number = np.cumsum(new) - 1
        together = np.bincount(number, minlength=1)[number] > 1
        left, groups, new = left[together], number[together], new[together]
        first = np.flatnonzero(new)
        if not len(left):
            break
    return left, first


def _spans(rows: pd.DataFrame, low: np.ndarray, high: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"doc": rows["doc"].to_numpy(), "text_key": rows["text_key"].to_numpy(), "low": low, "high": high})


def _resolve(rows: pd.DataFrame, depth: int) -> pd.DataFrame:
    """The spans that go from the first document of each piece, for whole anchors: rows sorted by anchor and piece.

    Pieces of the same anchor may share some of their strings.
    """
    anchor, doc, pieces = rows["anchor"].to_numpy(), rows["doc"].to_numpy(), rows["piece"].to_numpy()
    new_anchor = np.r_[True, anchor[1:] != anchor[:-1]]
    new = new_anchor | np.r_[True, pieces[1:] != pieces[:-1]]
    which, first = np.cumsum(new) - 1, np.flatnonzero(new)
    groups = np.cumsum(new_anchor)[first]
    mixed = np.bincount(groups)[groups] > 1
    nothing = _spans(rows[:0], np.empty(0, np.int64), np.empty(0, np.int64))
    if not mixed.any():
        return nothing
    chosen = first[mixed]
    lengths = np.fromiter(map(len, pieces[chosen]), np.int64, len(chosen))
    data = np.frombuffer(b"".join(pieces[chosen]), np.uint8)
    strings = lengths - depth + 1
    owner = np.repeat(np.arange(len(chosen)), strings)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
    begins = np.cumsum(lengths) - lengths
    left, heads = equal_strings(data, begins[owner] + within, groups[mixed][owner], depth)
    if not len(left):
        return nothing
    docs = doc[chosen][owner[left]]
    least = np.repeat(np.minimum.reduceat(docs, heads), np.diff(np.r_[heads, len(left)]))
    gone = np.sort(left[least < docs])
    if not len(gone):
        return nothing
    runs = np.r_[True, (np.diff(gone) != 1) | (np.diff(owner[gone]) != 0)]
    low, high = gone[runs], gone[np.r_[np.flatnonzero(runs)[1:] - 1, len(gone) - 1]]
    # the document may hold the piece in several places
    by_piece = pd.DataFrame({"which": which[chosen][owner[low]], "low": within[low], "high": within[high] + depth})
    own = pd.DataFrame({"which": which, "row": np.arange(len(rows))}).merge(by_piece, on="which")
    found = rows.iloc[own["row"].to_numpy()]
    return _spans(found, found["start"].to_numpy() + own["low"].to_numpy(), found["last"].to_numpy() + own["high"].to_numpy())


def repeated_spans(docs: DataFrame, depth: int, filter_bits: int) -> DataFrame:
    """Byte spans covered by a ``depth``-byte string that starts in an earlier document: ``doc``, ``text_key``, ``low``, ``high``.

    A piece that the same task has already met in an earlier document goes as a
    whole, so of a passage with any number of copies only a few are moved to
    where its anchor is resolved. Such rows have an empty piece and their span.
    """
    bitmap = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs, depth, filter_bits))

    def found_in(text: str, doc: int, key: int) -> tuple:
        raw = text.encode()
        data = np.frombuffer(raw, np.uint8)
        starts, counts, hashes, last = join_repeats(data, anchor_runs(data, depth), depth)
        slot = _slots(hashes, filter_bits).astype(np.int64)
        again = (bitmap.value[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 == 1
        starts, ends = starts[again], (starts + counts + depth - 1)[again]
        return (
            hashes[again].view(np.int64),
            [raw[i:j] for i, j in zip(starts.tolist(), ends.tolist())],
            np.full(len(starts), doc),
            np.full(len(starts), key),
            starts,
            last[again],
        )

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        earliest: dict[bytes, int] = {}  # of pieces met more than once

        def joined() -> pd.DataFrame:
            anchor, piece, doc, key, start, last = (np.concatenate(x) if i != 1 else x for i, x in enumerate(zip(*held)))
            piece = [p for found in piece for p in found]
            if len(earliest) > 100_000:
                earliest.clear()
            _, at, times = np.unique(anchor, return_inverse=True, return_counts=True)
            met: dict[bytes, int] = {}
            for i in np.flatnonzero(times[at] > 1).tolist():
                p, d = piece[i], int(doc[i])
                if p in met:
                    earliest[p] = min(met[p], d, earliest.get(p, _LAST))
                    met[p] = earliest[p]
                else:
                    met[p] = d
            gone = doc > np.fromiter((earliest.get(p, _LAST) for p in piece), np.int64, len(piece))
            for i in np.flatnonzero(gone).tolist():
                last[i] += len(piece[i])
                piece[i] = b""
            # settled rows may go anywhere
            anchor = np.where(gone, doc * 0x9E3779B1 + start, anchor)
            return pd.DataFrame({"anchor": anchor, "piece": piece, "doc": doc, "text_key": key, "start": start, "last": last})

        for batch in batches:
            for doc, key, text in zip(batch["doc"], batch["text_key"], batch["text"]):
                held.append(found_in(text, doc, key))
                n += len(held[-1][1])
                if n > 50_000:  # keeps a worker's memory small
                    yield joined()
                    held, n = [], 0
        if held:
            yield joined()

    def resolved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        piece, earliest = b"", _LAST  # the last one so far
        for batch in batches:
            settled = (batch["piece"].str.len() == 0).to_numpy(bool)
            if settled.any():
                yield _spans(batch[settled], batch["start"].to_numpy()[settled], batch["last"].to_numpy()[settled])
                batch = batch[~settled]
            if not len(batch):
                continue
            # copies in later documents go as a whole and are not held
            pieces, doc = batch["piece"].to_numpy(), batch["doc"].to_numpy()
            new = np.r_[pieces[0] != piece, pieces[1:] != pieces[:-1]]
            first = np.r_[earliest, doc[new]][np.cumsum(new)]
            piece, earliest = pieces[-1], first[-1]
            copies = doc > first
            if copies.any():
                gone = batch[copies]
                yield _spans(gone, gone["start"].to_numpy(), gone["last"].to_numpy() + gone["piece"].str.len().to_numpy(np.int64))
                batch = batch[~copies]
            if not len(batch):
                continue
            anchor = batch["anchor"].to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))  # rows are sorted; the last anchor may go on
            if held and (cut or held[0]["anchor"].iloc[-1] != anchor[-1]):
                yield _resolve(pd.concat([*held, batch[:cut]], ignore_index=True), depth)
                held = []
            elif cut:
                yield _resolve(batch[:cut].reset_index(drop=True), depth)
            held.append(batch[cut:])
        if held:
            yield _resolve(pd.concat(held, ignore_index=True), depth)

    return (
        docs.select(_order("doc_id").alias("doc"), F.hash("text").alias("text_key"), "text")
        .where(F.octet_length("text") >= depth)
        .mapInPandas(pieces, "anchor long, piece binary, doc long, text_key int, start int, last int")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "piece", "doc")
        .mapInPandas(resolved, "doc long, text_key int, low int, high int")
    )


def _order(column: str):
    return F.coalesce(F.col(column).cast("long"), F.lit(_LAST))


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Overlapping or touching (low, high) spans as their union, in order."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.r_[True, spans[1:, 0] > reach[:-1]]
    return np.stack([spans[new, 0], np.r_[reach[np.flatnonzero(new)[1:] - 1], reach[-1]]], axis=1)


def drop_repeated_bytes(docs: DataFrame, depth: int = 50, filter_bits: int = 29) -> DataFrame:
    """Remove every byte that lies in a ``depth``-byte string which also starts in an earlier document.

    Texts are UTF-8 bytes; strings never cross documents and are judged on the
    texts as given. An earlier document is one with a smaller integer
    ``doc_id``; a NULL id comes after all others. Repeats within a document
    don't count, nor do rows that repeat a ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (an array
    of removed ``low`` to ``high``, merged) and ``kept``, the bytes that remain.
    NULL and empty texts have no bytes. Other columns are not read.
    """
    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            unions = [merge_spans(np.stack(pair, axis=1)) for pair in zip(batch["low"], batch["high"])]
            yield batch.assign(low=[u[:, 0] for u in unions], high=[u[:, 1] for u in unions])

    with small_batches(docs.sparkSession):
        spans = stored(
            repeated_spans(docs, depth, filter_bits)
            .groupBy("doc", "text_key")
            .agg(F.collect_list(F.struct("low", "high")).alias("found"))
            .select("doc", "text_key", F.col("found.low").alias("low"), F.col("found.high").alias("high"))
            .mapInPandas(merged, "doc long, text_key int, low array<int>, high array<int>"),
            "spans",
        )
    touched = docs.sparkSession.sparkContext.broadcast(
        hash_bitmap(spans.select(F.xxhash64("doc", "text_key").alias("hash")), "hash")
    )
    kind = docs.schema["doc_id"].dataType.simpleString()

    def chosen(wanted: bool):
        def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch[in_bitmap(touched.value, batch["hash"].to_numpy(np.int64)) == wanted]

        return choose

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (whole[i : i + 500] for whole in batches for i in range(0, len(whole), 500)):
            rows = []
            for text, low, high in zip(batch["text"], batch["low"], batch["high"]):
                raw = (text or "").encode()
                gone = [] if low is None else np.stack([low, high], axis=1).tolist()
                edges = [0, *(edge for span in gone for edge in span), len(raw)]
                kept = b"".join(raw[i:j] for i, j in zip(edges[::2], edges[1::2]))
                rows.append((len(raw), [{"low": a, "high": b} for a, b in gone], kept))
            found = pd.DataFrame(rows, columns=["n_bytes", "spans", "kept"])
            found.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield found

    keyed = docs.select("doc_id", "text", _order("doc_id").alias("doc"), F.hash("text").alias("text_key"))
    hashed = keyed.withColumn("hash", F.xxhash64("doc", "text_key"))
    schema = f"doc_id {kind}, text string, doc long, text_key int, hash long"
    # only texts that may lose something are moved to where their spans are
    whole = hashed.mapInPandas(chosen(False), schema).withColumns(dict.fromkeys(("low", "high"), F.lit(None).cast("array<int>")))
    parted = hashed.mapInPandas(chosen(True), schema).join(spans, ["doc", "text_key"], "left")
    columns = ["doc_id", "text", "low", "high"]
    return (
        whole.select(columns)
        .union(parted.select(columns))
        .mapInPandas(cut, f"doc_id {kind}, n_bytes long, spans array<struct<low:long,high:long>>, kept binary")
    )
