"""Phrases whose words keep company: frequent phrases of two to four words, scored by how firmly they hold together.

Only phrases whose parts are all frequent can be frequent. The words are counted first. A sample of the documents
then proposes longer phrases, and one pass over all documents counts these together with their border: phrases that
aren't proposed though their parts are. A phrase of the border that turns out to be frequent means that longer ones
were missed. The last pass counts everything that this may concern, which closes the search, and with it the words
of all phrases found. So the sample decides how much that pass has to do, never which phrases are found.

Up to the last pass, phrases are 64-bit hashes, and what is known of them is a table of bits by hash, whose size is
fixed. Where two phrases share a hash or a bit, a task only counts more than it needs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.sharding import placement_key
from tickwise.llm.text_batches import mixed

LONGEST = 4
SAMPLED = 8
FILTER_BITS = 1 << 26
GROUP_BYTES = 1 << 21
HELD_PHRASES = 1 << 21
NO_LANGUAGE = "und"

_BLANK, _BREAK = b" ", b"\n"
_FOLDED = bytes(
    10 if chr(c) in ".,;:!?\n\v\f\r" else 32 if chr(c) == "\t" else c + 32 if 65 <= c <= 90 else c for c in range(256)
)


class PhraseFilter:
    """A set of phrases as bits by hash: holds every phrase that was added, and by chance some others."""

    def __init__(self, bits: np.ndarray) -> None:
        self.bits = bits

    @classmethod
    def of(cls, hashes: DataFrame) -> PhraseFilter:
        """The filter of the column hash. Spark sets the bits; the driver gets FILTER_BITS of them at most."""
        at = F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1  # bitmaps count from 1
        parts = hashes.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
        bits = np.zeros(FILTER_BITS // 8, np.uint8)
        for part, held in parts.collect():
            held = np.frombuffer(held, np.uint8)
            bits[(part - 1) * len(held) : part * len(held)] = held
        return cls(bits)

    def __or__(self, other: PhraseFilter) -> PhraseFilter:
        return PhraseFilter(self.bits | other.bits)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes & np.uint64(FILTER_BITS - 1)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class Words:
    """The words of some texts of one language, one after the other, with a break after each piece of text."""

    def __init__(self, lang: str, texts: list[bytes]) -> None:
        ids = {_BREAK: 0, b"": 1}
        tokens = _BREAK.join(texts).translate(_FOLDED).replace(_BREAK, b" \n ").split(_BLANK)
        place = np.fromiter((ids.setdefault(w, len(ids)) for w in tokens), np.int64, len(tokens))
        self.place, self.words = place[place != 1], list(ids)
        seed = xxhash.xxh64_intdigest(lang.encode())
        self.hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in self.words), np.uint64, len(ids))[self.place]

    def phrases(
        self, longest: int, proposed: PhraseFilter | None, counted: PhraseFilter | None = None
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length: the hash of the phrase from each word on, whether it counts, and whether it didn't before.

        A phrase counts if both its parts one word shorter do and are proposed. counted is the proposal of an earlier
        pass; what counts now but didn't then is taken as proposed itself.
        """
        hashes, counts = self.hashes, self.place != 0
        before = counts if counted else np.zeros(len(counts), bool)
        for length in range(1, longest + 1):
            new = counts & ~before
            yield length, hashes, counts, new
            if length == longest:
                return
            held = counts & proposed.holds(hashes)
            if counted:
                held, before = held | new, before & counted.holds(hashes)
            # The next longer phrase from a word on has the parts from there and from the word after.
            counts, before = (np.r_[at[1:] & at[:-1], np.zeros(min(len(at), 1), bool)] for at in (held, before))
            last = np.r_[self.hashes[length:], np.zeros(min(length, len(hashes)), np.uint64)]
            hashes = mixed(hashes * np.uint64(0x9E3779B97F4A7C15) + last)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """The texts of the batches (lang, text) by language, some megabytes at a time."""
    held: dict[str, list[bytes]] = defaultdict(list)
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.large_binary())):
            held[lang].append(text.as_py() or b"")
            size += len(held[lang][-1])
            if size >= GROUP_BYTES:
                while held:
                    yield _next_words(held)
                size = 0
    while held:
        yield _next_words(held)


def _next_words(held: dict[str, list[bytes]]) -> tuple[str, Words]:
    lang, texts = held.popitem()
    return lang, Words(lang, texts)


def _added(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The sums of several tables of (keys, numbers), in order of the key."""
    keys, n = (np.concatenate(column) for column in zip(*counts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[first], np.add.reduceat(n[order], first) if len(keys) else n


def _pressed(hashes: np.ndarray, n: np.ndarray) -> bytes:
    """Ascending 32-bit hashes and their numbers, compressed as steps with equal bytes side by side: the upper ones hardly vary."""
    table = np.stack([np.diff(hashes, prepend=hashes.dtype.type(0)), n.astype(hashes.dtype)]).astype("<u4")
    return pa.compress(table.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _restored(counts: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes and numbers that _pressed was given; size is how many."""
    planes = np.frombuffer(pa.decompress(counts, 8 * size, "zstd"), np.uint8).reshape(4, -1)
    steps, n = np.ascontiguousarray(planes.T).view("<u4").reshape(2, -1)
    return np.cumsum(steps, dtype=np.uint32), n.astype(np.int64)


def _frequent_hashes(docs: DataFrame, lengths: range, least: int, proposed: PhraseFilter | None = None) -> PhraseFilter:
    """The phrases of these lengths that count (see Words.phrases) and occur at least so often in docs.

    Most phrases are rare, so their counts are many. They travel packed by bucket, the lowest bits of the hash; the
    next 32 bits tell apart the phrases of a bucket. Buckets grow in number with the partitions of docs, not in size.
    """
    bits = (4 * docs.rdd.getNumPartitions()).bit_length()
    buckets = np.uint64((1 << bits) - 1)

    def packed(counts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, n = _added(counts)
        ends = np.searchsorted(keys >> np.uint64(32), np.arange(int(buckets) + 2, dtype=np.uint64))
        held, hashes = np.flatnonzero(np.diff(ends)), keys & np.uint64(0xFFFFFFFF)
        counts = pa.array([_pressed(hashes[x:y], n[x:y]) for x, y in zip(ends[held], ends[held + 1])], pa.binary())
        return pa.record_batch([held.astype(np.int32), np.diff(ends)[held].astype(np.int32), counts], ["bucket", "size", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for _, words in _groups(batches):
            for length, hashes, counts, _ in words.phrases(lengths[-1], proposed):
                if length in lengths:
                    hashes = hashes[counts]
                    keys = (hashes & buckets) << np.uint64(32) | hashes >> np.uint64(bits) & np.uint64(0xFFFFFFFF)
                    held.append(np.unique(keys, return_counts=True))
            if sum(len(keys) for keys, _ in held) > HELD_PHRASES:
                held = [_added(held)]
                if len(held[0][0]) > HELD_PHRASES // 2:
                    yield packed(held)
                    held = []
        if held:
            yield packed(held)

    def frequent(bucket: int, counts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        hashes, n = _added(counts)
        return pa.record_batch([(hashes[n >= least].astype(np.int64) << bits) + bucket], ["hash"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []
        for batch in batches:
            for bucket, size, counts in zip(*(batch[name].to_pylist() for name in ("bucket", "size", "counts"))):
                if bucket != now and held:
                    yield frequent(now, held)
                    held = []
                now = bucket
                held.append(_restored(counts, size))
        if held:
            yield frequent(now, held)

    counted = docs.select("lang", "text").mapInArrow(count, "bucket int, size int, counts binary")
    return PhraseFilter.of(counted.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(total, "hash bigint"))


def _summed(counts: list[pa.Table]) -> pa.Table:
    """The tables (bucket, lang, phrase, n) as one, with a row for each phrase."""
    keys = ["bucket", "lang", "phrase"]
    found = pa.concat_tables(counts).group_by(keys, use_threads=False).aggregate([("n", "sum")])
    return found.select([*keys, "n_sum"]).rename_columns([*keys, "n"])


def _packed_phrases(counts: list[pa.Table]) -> pa.RecordBatch:
    """A row for each bucket: its phrases in order, compressed, as neighbours mostly begin alike."""
    table = _summed(counts).sort_by([(name, "ascending") for name in ("bucket", "lang", "phrase")])
    bucket = table["bucket"].to_numpy()
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    rows = []
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(bucket)]):
        part = table.slice(start, end - start)
        langs = part["lang"].value_counts()
        phrases = _BREAK.join(part["phrase"].to_pylist())
        n = part["n"].to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
        rows.append((
            int(bucket[start]), langs.field("values").to_pylist(), langs.field("counts").to_pylist(), len(phrases),
            pa.compress(phrases, "zstd", asbytes=True), pa.compress(n, "zstd", asbytes=True),
        ))
    types = [pa.int32(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary()]
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], ["bucket", "langs", "sizes", "length", "phrases", "n"])


def _unpacked_phrases(bucket: int, langs: list[str], sizes: list[int], length: int, phrases: bytes, n: bytes) -> pa.Table:
    """The table (bucket, lang, phrase, n) of a row of _packed_phrases."""
    size = sum(sizes)
    counts = np.frombuffer(pa.decompress(n, 8 * size, "zstd"), np.uint8).reshape(8, -1)
    return pa.table({
        "bucket": np.full(size, bucket, np.int32), "lang": pa.array(np.repeat(np.array(langs, object), sizes), pa.string()),
        "phrase": pa.array(pa.decompress(phrases, length, "zstd", asbytes=True).split(_BREAK), pa.binary()),
        "n": np.ascontiguousarray(counts.T).view("<i8").ravel(),
    })


def _phrases(docs: DataFrame, proposed: PhraseFilter, counted: PhraseFilter) -> DataFrame:
    """(lang, phrase, length, n) of all phrases that are proposed or didn't count before; length 0: the number of words.

    Every task has most of the frequent phrases, so they travel packed by bucket, as in _frequent_hashes.
    """
    buckets = np.uint64(4 * docs.rdd.getNumPartitions())

    def table(lang: str, bucket: np.ndarray, phrases: list[bytes], n: np.ndarray) -> pa.Table:
        return pa.table({"bucket": bucket.astype(np.int32), "lang": pa.array([lang] * len(n), pa.string()), "phrase": pa.array(phrases, pa.binary()), "n": n})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for lang, words in _groups(batches):
            held.append(table(lang, np.zeros(1), [b""], np.array([np.count_nonzero(words.place)])))
            for length, hashes, counts, new in words.phrases(LONGEST, proposed, counted):
                wanted = np.flatnonzero(counts & (proposed.holds(hashes) | new))
                found, first, n = np.unique(hashes[wanted], return_index=True, return_counts=True)
                for at in range(0, len(n), 10_000):
                    starts = wanted[first[at : at + 10_000], None] + np.arange(length)
                    phrases = [_BLANK.join([words.words[w] for w in p]) for p in words.place[starts].tolist()]
                    held.append(table(lang, found[at : at + 10_000] % buckets, phrases, n[at : at + 10_000]))
            if sum(map(len, held)) > HELD_PHRASES // 2:
                held = [_summed(held)]
                if len(held[0]) > HELD_PHRASES // 4:
                    yield _packed_phrases(held)
                    held = []
        if held:
            yield _packed_phrases(held)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if row[0] != now and held:
                    yield from rows(held)
                    held = []
                now = row[0]
                held.append(_unpacked_phrases(*row))
        if held:
            yield from rows(held)

    def rows(held: list[pa.Table]) -> list[pa.RecordBatch]:
        found = _summed(held)
        return found.set_column(2, "phrase", found["phrase"].cast(pa.string())).select(["lang", "phrase", "n"]).to_batches()

    kinds = "bucket int, langs array<string>, sizes array<bigint>, length bigint, phrases binary, n binary"
    packed = docs.select("lang", "text").mapInArrow(count, kinds).repartition("bucket").sortWithinPartitions("bucket")
    length = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return packed.mapInArrow(total, "lang string, phrase string, n bigint").select("lang", "phrase", length.alias("length"), "n")


def frequent_phrases(docs: DataFrame, least: int = 30, sampled: int = SAMPLED) -> DataFrame:
    """(lang, phrase, length, n) of every phrase of up to LONGEST words with at least so many occurrences.

    docs has doc_id, text and lang. Rows of length 0 hold the number of all words of a lang. One document in
    `sampled`, by the hash of its id, makes the proposal.
    """
    texts = docs.select("doc_id", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    sample = texts.where(F.pmod(placement_key(F.col("doc_id"), F.col("text")), F.lit(sampled)) == 0)
    words = proposed = _frequent_hashes(texts, range(1, 2), least)
    likely = -(-least // (2 * sampled))  # half of what the sample should hold of such a phrase, so that few are missed
    for length in range(2, LONGEST):
        proposed |= _frequent_hashes(sample, range(length, length + 1), likely, proposed)
    counted = words | _frequent_hashes(texts, range(2, LONGEST + 1), least, proposed)
    return _phrases(texts, counted, proposed).where((F.col("n") >= least) | (F.col("length") == 0))


def _part(first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, sampled: int = SAMPLED) -> DataFrame:
    """For each language its firmest phrases: lang, rank, phrase, a, l, r, n, score.

    docs has doc_id, text and lang (null: NO_LANGUAGE). A to Z count in lower case; phrases don't reach over
    punctuation or line ends. a counts the phrase. It is cut in two where that scores lowest (then: first); l and r
    count the parts, and the score is floor(2,000,000 a / (l + r)). A phrase inside a longer one that has at least
    80 percent of its occurrences is left out. n counts all words of the language. The `top` phrases by score, a and
    phrase are returned, fewer if there aren't so many. Null and empty texts have no phrases; repeated rows count again.
    """
    found = frequent_phrases(docs, least, sampled).checkpoint()
    exact = "decimal(20,0)"
    phrases = found.where("length > 1").select(
        "lang", "phrase", "length", F.col("n").alias("a"), F.split("phrase", " ").alias("words")
    )
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1))).select(
        "lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("length")).alias("right")
    )
    parts = found.where("length > 0").select("lang", "phrase", "n")
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.withColumnsRenamed({"phrase": side, "n": name}), ["lang", side])
    cuts = cuts.withColumn("score", F.expr(f"2000000 * cast(a as {exact}) div (cast(l as {exact}) + cast(r as {exact}))"))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = phrases.where("length > 2").select(
        "lang", "a", "words", F.explode(F.sequence(F.lit(2), F.col("length") - 1)).alias("size"), "length"
    ).select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)).alias("at"))
    longer = inner.select("lang", "a", _part(F.col("at"), F.col("size")).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    held = 100 * F.coalesce("longer", F.lit(0)).cast(exact) >= 80 * F.col("a").cast(exact)
    left = weakest.join(longer, ["lang", "phrase"], "left").where(~held)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    totals = found.where("length = 0").select("lang", "n")
    ranked = left.withColumn("rank", place).where(F.col("rank") <= top).join(totals, "lang")
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
