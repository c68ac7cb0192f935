"""Removing long byte strings that occurred before, by a distributed merge sort of suffixes.

Two equal strings of 100 bytes hold the same anchor, the 32-byte piece with
the smallest hash, at the same place. So it's enough to sort the suffixes
that start at anchors, each with the bytes before it: strings that repeat
lie in an interval of suffixes that share the whole anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.dart_minhash import mixed
from tessera.llm.staging import documents
from tessera.llm.suffix_merge import decoded, front_coded, merged

LENGTH = 100
ANCHOR = 32
SAMPLE = 20_000
RUN = (
    "slice int, bucket int, shared binary, tails binary, sizes binary, lefts binary, left_sizes binary, docs binary, texts binary, "
    "anchors binary, done binary"
)
SPAN = np.dtype([("text", "<i8"), ("start", "<i4"), ("end", "<i4")])


def anchors(text: np.ndarray, length: int = LENGTH, anchor: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all strings of ``length`` bytes in ``text``.

    Returns each anchor's place, hash, and the first and last start of the
    strings that it serves.
    """
    starts = len(text) - length + 1
    if starts <= 0:
        none = np.zeros(0, np.int64)
        return none, none.view(np.uint64), none, none
    hashes, size = mixed(text.astype(np.uint64) + np.uint64(1)), 1
    while size < anchor:
        hashes = hashes[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + (hashes[size:] ^ hashes[size:] >> np.uint64(29))
        size *= 2
    hashes = mixed(hashes)
    # The place in the low bits makes the first of equal hashes the smallest.
    least = hashes >> np.uint64(28) << np.uint64(28) | np.arange(len(hashes), dtype=np.uint64)
    window, reach = length - anchor + 1, 1
    while 2 * reach <= window:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:starts], least[window - reach:window - reach + starts])
    places = (least & np.uint64((1 << 28) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    at = places[first]
    return at, hashes[at], first, np.concatenate([first[1:], [starts]]) - 1


def _covered(strings: bytes, first: int, seen: set[bytes], length: int) -> Iterator[tuple[int, int]]:
    """Spans of the strings of ``length`` bytes that ``seen`` has; the others join it."""
    begin = None
    for start in range(len(strings) - length + 1):
        string = strings[start:start + length]
        if string in seen:
            begin = start if begin is None else begin
            continue
        seen.add(string)
        if begin is not None:
            yield first + begin, first + start - 1 + length
            begin = None
    if begin is not None:
        yield first + begin, first + len(strings)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut from every text each string of ``length`` bytes that starts earlier too.

    Texts count as UTF-8 bytes and are judged as they came in: overlapping
    repeats all go. Earlier means a smaller ``doc_id`` (NULL first, equal
    ones in the order of a hash of the text) or an earlier start in the same
    text. Rows that agree in ``doc_id`` and ``text`` count as one document.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept``, the bytes that stay.

    Steps: anchors that occur once are left out; each bucket of documents
    settles its own repeats and sends its other suffixes as a sorted run, cut
    at common splitters; each slice is merged over all runs; what is covered
    returns to the documents' buckets.
    """
    spark = docs.sparkSession
    buckets = max(32, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    docs = docs.select(F.col("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", F.xxhash64("doc_id", "text"))
    docs = docs.withColumn("bucket", (F.col("text_id").bitwiseAND(0xFFFFFFFF) % buckets).cast("int"))

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [anchors(np.frombuffer(text.encode(), np.uint8), length)[1] for text in batch["text"]]
            owner = np.repeat(batch["text_id"].to_numpy(np.int64).astype(np.uint32), [len(h) for h in found])
            hashes = np.concatenate([*found, np.zeros(0, np.uint64)])
            shard = (hashes % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            cuts = np.searchsorted(shard[order], np.arange(buckets + 1))
            packed = (hashes[order] >> np.uint64(32)).astype(np.uint32), owner[order]
            yield pd.DataFrame({"shard": np.arange(buckets), **{
                name: [array[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)] for name, array in zip(("hashes", "owners"), packed, strict=True)
            }})

    def repeated(rows: pd.DataFrame) -> pd.DataFrame:
        hashes, owners = (np.frombuffer(b"".join(rows[name]), np.uint32) for name in ("hashes", "owners"))
        _, of, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        pairs = np.unique(owners[counts[of] > 1].astype(np.uint64) << np.uint64(32) | hashes[counts[of] > 1])
        home = (pairs >> np.uint64(32)) % np.uint64(buckets)
        order = np.argsort(home, kind="stable")
        cuts = np.searchsorted(home[order], np.arange(buckets + 1))
        return pd.DataFrame({"bucket": np.arange(buckets), "pairs": [pairs[order[a:b]].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]})

    candidates = docs.select("text", "text_id").mapInPandas(pieces, "shard int, hashes binary, owners binary").groupBy("shard").applyInPandas(repeated, "bucket int, pairs binary")

    # Places to cut all runs at, from a sample of text; they decide who merges what, not the result.
    count = docs.count()
    middle = (F.length("text") * F.rand(3)).cast("int") + 1
    sample = docs.sample(min(1.0, SAMPLE / max(count, 1)), 3).select(F.substring("text", middle, F.lit(16)).alias("s")).collect()
    ordered = sorted(r["s"].encode() for r in sample)
    splitters = sorted({ordered[i * len(ordered) // buckets] for i in range(1, buckets)} if ordered else set())

    def runs(texts: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        pairs = np.sort(np.frombuffer(b"".join(wanted["pairs"]), np.uint64))
        local: dict[tuple[bytes, bytes], tuple[int, int, int]] = {}
        done = []
        once = texts.drop_duplicates("text_id")
        keys = [np.iinfo(np.int64).min if key is None else int(key) for key in once["doc_id"]]
        for key, text_id, text in sorted(zip(keys, once["text_id"].tolist(), once["text"], strict=True)):
            raw = text.encode()
            at, hashes, first, last = anchors(np.frombuffer(raw, np.uint8), length)
            mine = np.uint64((text_id & 0xFFFFFFFF) << 32) | hashes >> np.uint64(32)
            place = np.minimum(np.searchsorted(pairs, mine), max(len(pairs) - 1, 0))
            live = np.flatnonzero(pairs[place] == mine) if len(pairs) else []
            for a, start, end in zip(at[live].tolist(), first[live].tolist(), last[live].tolist(), strict=True):
                item = raw[a:end + length], raw[start:a]
                if item in local:
                    done.append((text_id, start, end + length))
                else:
                    local[item] = (key, text_id, a)
        items = sorted(local)
        cuts = [0, *np.searchsorted(np.array([i[0][:16] for i in items], object), np.array(splitters, object)).tolist(), len(items)] if items else [0]
        out = []
        for number, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            if a < b:
                shared, tails, sizes = front_coded([right for right, _ in items[a:b]])
                doc_ids, text_ids, places = (np.array(x, np.int64).tobytes() for x in zip(*(local[i] for i in items[a:b]), strict=True))
                lefts = [left for _, left in items[a:b]]
                small = lambda values: np.array(values, np.uint16).tobytes()
                out.append((number, small(shared), tails, small(sizes), b"".join(lefts), small([len(x) for x in lefts]), doc_ids, text_ids, places, b""))
        out.append((len(splitters) + 1, *[b""] * 8, np.array(done, SPAN).tobytes()))
        bucket = (texts if len(texts) else wanted)["bucket"].iloc[0]
        return pd.DataFrame([(row[0], bucket, *row[1:]) for row in out], columns=[c.split()[0] for c in RUN.split(", ")])

    by_bucket = docs.select(F.col("doc_id").cast("string"), "text", "text_id", "bucket").groupBy("bucket")
    sent = by_bucket.cogroup(candidates.where("length(pairs) > 0").groupBy("bucket")).applyInPandas(runs, RUN)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        spans: dict[int, list[tuple[int, int, int]]] = {}
        rest = [(row.bucket, row.done) for row in rows.itertuples() if row.done]
        rows = rows[rows["sizes"].map(len) > 0]
        numbers = lambda name, kind: [np.frombuffer(x, kind).tolist() for x in rows[name]]
        shared, sizes, left_sizes = (numbers(name, np.uint16) for name in ("shared", "sizes", "left_sizes"))
        of = list(zip(*(numbers(name, np.int64) for name in ("docs", "texts", "anchors")), strict=True))
        bucket = rows["bucket"].tolist()
        lefts = [iter(_cut(x, n)) for x, n in zip(rows["lefts"], left_sizes, strict=True)]
        keys = [iter(zip(*x, strict=True)) for x in of]
        group: list[tuple[tuple[int, int, int], int, bytes, bytes]] = []

        def settle() -> None:
            if len(group) > 1:
                seen, whole = set(), set()
                for (_, text_id, at), home, left, right in sorted(group):
                    start = at - len(left)
                    if (left, right) in whole:
                        spans.setdefault(home, []).append((text_id, start, at + len(right)))
                    else:
                        whole.add((left, right))
                        spans.setdefault(home, []).extend((text_id, a, b) for a, b in _covered(left + right, start, seen, length))

        for known, run, right in merged([decoded(*x) for x in zip(shared, rows["tails"], sizes, strict=True)]):
            if known < ANCHOR:
                settle()
                group = []
            group.append((next(keys[run]), bucket[run], next(lefts[run]), right))
        settle()
        out = [(home, np.array(found, SPAN).tobytes()) for home, found in spans.items() if found]
        return pd.DataFrame(out + rest, columns=["bucket", "spans"])

    covered = sent.groupBy("slice").applyInPandas(merge, "bucket int, spans binary")

    def cut(texts: pd.DataFrame, removed: pd.DataFrame) -> pd.DataFrame:
        spans = np.sort(np.frombuffer(b"".join(removed["spans"]), SPAN), order=["text", "start"])
        out = []
        for key, text_id, text in zip(texts["doc_id"], texts["text_id"], texts["text"], strict=True):
            raw, kept, at, n = text.encode(), [], 0, 0
            own = spans[np.searchsorted(spans["text"], text_id):np.searchsorted(spans["text"], text_id, side="right")]
            for _, start, end in own.tolist():
                if start > at or not n:
                    kept.append(raw[at:start])
                    n += 1
                at = max(at, end)
            kept = b"".join([*kept, raw[at:]])
            out.append((key, len(raw), len(raw) - len(kept), n, kept))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    result = by_bucket.cogroup(covered.groupBy("bucket")).applyInPandas(cut, "doc_id string, n_bytes long, n_removed long, n_spans long, kept binary")
    return result.withColumn("doc_id", F.col("doc_id").cast("long"))


def _cut(joined: bytes, sizes: list[int]) -> Iterator[bytes]:
    at = 0
    for size in sizes:
        yield joined[at:at + size]
        at += size


def document_unique_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from every document because they occurred before, and a checksum of the rest."""
    return remove_repeats(documents(spark, tables_dir)).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
