"""Language-model scores from a log-frequency Bloom filter of n-gram counts, beside an exact unigram baseline."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..tables import read_table
from .labels import fold
from .text import BLANK_SEPARATED, mix, text_bytes, word_hashes

# The token that ends every text and stands before its first word.
END = np.uint64(0x5851F42D4C957F2D)

# The bits of a hash that tell apart n-grams of one bucket.
SHORT = np.uint64(2**32 - 1)

# Share of the bigram estimate in a probability; the unigram estimate has the rest.
BIGRAM_SHARE = 0.1

# Filter bits for each level that an n-gram reaches; the filter grows with the corpus and errs alike at every size.
BITS_PER_ENTRY = 10
PROBES = 4

# Exact counts of at most this many frequent words go to every worker; the others are joined.
FREQUENT_WORDS = 500_000

# Text bytes whose n-grams one task merges into one segment of the filter.
BUCKET_BYTES = 8 << 20

# N-grams that are looked up in a segment at once.
LOOKED_UP_AT_ONCE = 500_000

# Texts whose tokens are looked up together, and texts whose n-grams are counted together.
TEXTS_AT_ONCE = 1_000
COUNTED_AT_ONCE = 3_000


def tokens_of(text) -> np.ndarray:
    """Hashes of the words of a whole text and of the end; a missing text has only the end."""
    return np.append(word_hashes(text), END)


def bigrams_of(tokens: np.ndarray) -> np.ndarray:
    """One hash per token and the token before it; the first follows an end."""
    return mix(np.append(END, tokens[:-1]) * np.uint64(0x9E3779B97F4A7C15) + tokens)


def levels(counts: np.ndarray) -> np.ndarray:
    """Logarithmic size of each count: 1 for 1, 2 for 2 and 3, 3 for 4 to 7, and so on; 0 for none."""
    return np.frexp(counts.astype(np.float64))[1]


def typical_count(level: np.ndarray) -> np.ndarray:
    """The middle of the counts that share a level."""
    return np.where(level > 0, np.maximum(1.0, 1.5 * 2.0 ** (level - 1.0) - 0.5), 0.0)


def bucket_of(grams: np.ndarray, buckets: int) -> np.ndarray:
    return ((grams >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64)


def probe_place(grams: np.ndarray, level: int, probe: int, bits: int) -> np.ndarray:
    """A bit that stands for "this n-gram reaches this level"; all PROBES of them must be set."""
    salt = (level * PROBES + probe) * 0xA24BAED4963EE407 % 2**64
    return (mix(grams ^ np.uint64(salt)) % np.uint64(bits)).astype(np.int64)


def filter_segment(grams: np.ndarray, counts: np.ndarray, bits: int) -> np.ndarray:
    """A bit array in which each n-gram is marked at its own level and at every level below."""
    marked, level = np.zeros(bits, bool), levels(counts)
    for reached in range(1, int(level.max(initial=0)) + 1):
        for probe in range(PROBES):
            marked[probe_place(grams[level >= reached], reached, probe, bits)] = True
    return np.packbits(marked, bitorder="little")


@dataclass(frozen=True)
class CountFilter:
    """Approximate counts: an n-gram's level is the last of a row of successful membership probes."""

    segments: np.ndarray
    bits: int
    buckets: int

    def reached(self, grams: np.ndarray) -> np.ndarray:
        """The level of each n-gram, 0 for one that was never counted."""
        found, alive, level = np.zeros(len(grams), np.int64), np.arange(len(grams)), 0
        offset = bucket_of(grams, self.buckets) * (self.bits // 8)
        while len(alive):
            level += 1
            for probe in range(PROBES):
                place = probe_place(grams[alive], level, probe, self.bits)
                byte = self.segments[offset[alive] + (place >> 3)]
                alive = alive[(byte >> (place & 7).astype(np.uint8)) & 1 == 1]
            found[alive] = level
        return found

    def counts(self, grams: np.ndarray) -> np.ndarray:
        return typical_count(self.reached(grams))


def short_keys(grams: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each n-gram above 32 bits of its hash.

    A bucket holds a few million n-grams at any corpus size, so two of them
    share these bits about once in a thousand, far less than the filter errs.
    """
    return bucket_of(grams, buckets).astype(np.uint64) << np.uint64(32) | grams & SHORT


def by_bucket(keys: np.ndarray, buckets: int) -> list[tuple[int, int, int]]:
    """(bucket, start, stop) of each bucket that sorted keys lie in."""
    ends = np.searchsorted(keys, np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32)).tolist()
    return [(b, i, j) for b, (i, j) in enumerate(zip(ends, ends[1:])) if j > i]


def pack_sorted(keys: np.ndarray) -> bytes:
    """Short sorted keys of one bucket as gaps, byte by byte: first all lowest bytes; the higher ones compress well."""
    return np.diff((keys & SHORT).astype("<u4"), prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack_sorted(packed: bytes) -> np.ndarray:
    gaps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<u4")
    return np.cumsum(gaps.ravel(), dtype=np.uint64)


def _merged(rows: pd.DataFrame, unpack) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-grams of packed rows, with their total counts."""
    grams = np.concatenate([np.empty(0, np.uint64), *map(unpack, rows["grams"])])
    order = np.argsort(grams)
    grams, counts = grams[order], np.frombuffer(b"".join(rows["counts"]), np.int64)[order]
    first = np.flatnonzero(np.diff(grams, prepend=~grams[:1]))
    return grams[first], np.add.reduceat(counts, first) if len(first) else counts


def count_ngrams(docs: DataFrame, buckets: int) -> DataFrame:
    """For each bucket, exact counts of its words and the filter segment of all its words and bigrams.

    Texts are counted thousands at a time before anything is shuffled, so a
    word that makes up a third of all tokens is one number per count.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), COUNTED_AT_ONCE):
                tokens = np.concatenate([tokens_of(t) for t in batch["text"].iloc[start:start + COUNTED_AT_ONCE]])
                words, counts = np.unique(tokens, return_counts=True)
                keys = short_keys(words, buckets)
                order = np.argsort(keys)
                words, n = words[order], counts[order].astype(np.int64)
                found = [("word", b, words[i:j].tobytes(), n[i:j].tobytes()) for b, i, j in by_bucket(keys[order], buckets)]
                pairs, counts = np.unique(short_keys(bigrams_of(tokens), buckets), return_counts=True)
                m = counts.astype(np.int64)
                found += [("bigram", b, pack_sorted(pairs[i:j]), m[i:j].tobytes()) for b, i, j in by_bucket(pairs, buckets)]
                yield pd.DataFrame(found, columns=["kind", "bucket", "grams", "counts"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        words, n = _merged(rows[rows["kind"] == "word"], lambda packed: np.frombuffer(packed, np.uint64))
        pairs, m = _merged(rows[rows["kind"] == "bigram"], unpack_sorted)
        grams, counts = np.append(words & SHORT, pairs), np.append(n, m)
        bits = (int(levels(counts).sum()) * BITS_PER_ENTRY // 64 + 1) * 64
        return pd.DataFrame({"bucket": rows["bucket"].iloc[:1], "words": [words.tobytes()], "counts": [n.tobytes()],
                             "segment": [filter_segment(grams, counts, bits).tobytes()]})

    return docs.select("text").mapInPandas(count, "kind string, bucket int, grams binary, counts binary") \
        .groupBy("bucket").applyInPandas(merge, "bucket int, words binary, counts binary, segment binary")


def _unpack(row) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row.words, np.uint64), np.frombuffer(row.counts, np.int64)


def _level_sizes(counted: DataFrame) -> dict[int, tuple[int, int]]:
    """(words, occurrences) for each level; a few dozen rows."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                counts = _unpack(row)[1]
                level = levels(counts)
                yield pd.DataFrame({"level": range(1, int(level.max(initial=0)) + 1)}).assign(
                    words=np.bincount(level)[1:], total=np.bincount(level, counts)[1:].astype(np.int64))

    rows = counted.mapInPandas(measure, "level int, words long, total long") \
        .groupBy("level").agg(F.sum("words").alias("words"), F.sum("total").alias("total")).collect()
    return {r["level"]: (r["words"], r["total"]) for r in rows}


@dataclass(frozen=True)
class LanguageModel:
    """The filter's segments and the counts of rarer words, which stay in Spark, and what every worker needs."""

    segments: DataFrame
    buckets: int
    frequent: Broadcast
    train_tokens: int
    distinct: int
    rare: DataFrame


def train(docs: DataFrame) -> LanguageModel:
    """Count the n-grams of all given documents and build the filter from them, one segment per bucket."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    counted = cut_lineage(count_ngrams(docs, buckets))
    words = counted.select("words", "counts")
    sizes = _level_sizes(words)
    frequent = max(sizes, default=0) + 1
    while frequent > 1 and sum(n for level, (n, _) in sizes.items() if level >= frequent - 1) <= FREQUENT_WORDS:
        frequent -= 1

    def choose(common: bool):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.itertuples():
                    grams, counts = _unpack(row)
                    kept = (levels(counts) >= frequent) == common
                    yield pd.DataFrame({"token": grams[kept].astype(np.int64), "n": counts[kept]})
        return run

    known = words.mapInPandas(choose(True), "token long, n long").toPandas()
    tokens = known["token"].to_numpy(np.int64).astype(np.uint64)
    order = np.argsort(tokens)
    shared = docs.sparkSession.sparkContext.broadcast((tokens[order], known["n"].to_numpy(np.int64)[order]))
    return LanguageModel(counted.select("bucket", "segment"), buckets, shared, sum(n for _, n in sizes.values()),
                         sum(n for n, _ in sizes.values()), words.mapInPandas(choose(False), "token long, n long"))


def pack_texts(docs: DataFrame) -> DataFrame:
    """Blocks of texts: their ids, and their words in compressed lines, one for each text."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                rows = batch.iloc[start:start + TEXTS_AT_ONCE]
                # Line feeds separate words like spaces do, so none is left inside a text.
                lines = b"\n".join(text_bytes(text).translate(BLANK_SEPARATED) for text in rows["text"])
                yield pd.DataFrame({"ids": [rows["doc_id"].tolist()], "lines": [zlib.compress(lines, 1)]})

    # Ids travel as text, which holds every number exactly, missing ones beside it.
    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text") \
        .mapInPandas(pack, "ids array<string>, lines binary").withColumn("block", F.monotonically_increasing_id())


def _ngrams(row, buckets: int) -> tuple[np.ndarray, ...]:
    """Of a block: its words, each token's place in them, all n-grams as sorted short keys, and words and pairs in these."""
    texts = zlib.decompress(row.lines).decode("utf-8", "surrogatepass").split("\n")
    words, places = np.unique(np.concatenate([tokens_of(text) for text in texts]), return_inverse=True)
    # Every text ends with END, so the first token of the next one follows an end here as well.
    keys, found = np.unique(short_keys(np.append(words, bigrams_of(words[places])), buckets), return_inverse=True)
    return words, places, keys, found[:len(words)], found[len(words):]


def look_up(blocks: DataFrame, model: LanguageModel) -> DataFrame:
    """(block, bucket, levels): the filter's levels of each block's distinct n-grams, in order.

    N-grams are sent to the segment that may hold them, so no worker ever
    needs more than one segment, and work grows in proportion to the texts.
    """
    buckets = model.buckets

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                keys = _ngrams(row, buckets)[2]
                yield pd.DataFrame([(row.block, b, pack_sorted(keys[i:j])) for b, i, j in by_bucket(keys, buckets)],
                                   columns=["block", "bucket", "grams"])

    def answer(asked: pd.DataFrame, segments: pd.DataFrame) -> pd.DataFrame:
        grams = np.concatenate([np.empty(0, np.uint64), *map(unpack_sorted, asked["grams"])])
        found = np.zeros(len(grams), np.uint8)
        for segment in segments["segment"]:
            known = CountFilter(np.frombuffer(segment, np.uint8), len(segment) * 8, 1)
            for start in range(0, len(grams), LOOKED_UP_AT_ONCE):
                found[start:start + LOOKED_UP_AT_ONCE] = known.reached(grams[start:start + LOOKED_UP_AT_ONCE])
        ends = np.cumsum([0, *(len(g) // 4 for g in asked["grams"])]).tolist()
        return pd.DataFrame({"block": asked["block"], "bucket": asked["bucket"],
                             "levels": [found[i:j].tobytes() for i, j in zip(ends, ends[1:])]})

    return blocks.select("block", "lines").mapInPandas(ask, "block long, bucket int, grams binary") \
        .groupBy("bucket").cogroup(model.segments.groupBy("bucket")) \
        .applyInPandas(answer, "block long, bucket int, levels binary")


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every row.

    ``base_score`` is the exact smoothed unigram log10 probability.  Frequent
    words are looked up by the workers, all others joined with their counts.
    For ``score``, a token's probability mixes its share of what followed the
    token before it with its own smoothed share of all tokens, both from
    filter counts.  Missing texts count as empty; repeated rows are scored
    each for itself.
    """
    shared, total, distinct, buckets = model.frequent, model.train_tokens, model.distinct, model.buckets

    def run(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        known, n = shared.value
        row = next(blocks.itertuples())
        words, places, _, singles, pairs = _ngrams(row, buckets)
        counts = typical_count(np.frombuffer(b"".join(answers.sort_values("bucket")["levels"]), np.uint8))
        seen, together = counts[singles], counts[pairs]
        end = np.searchsorted(words, END)
        unigram = (seen + 0.5) / (total + 0.5 * (distinct + 1))
        follows = np.minimum(1.0, together / np.maximum(seen[np.append(end, places[:-1])], 1.0))
        chance = np.minimum(1.0, BIGRAM_SHARE * follows + (1 - BIGRAM_SHARE) * unigram[places])

        place = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
        found = known[place] == words if len(known) else np.zeros(len(words), bool)
        logs = np.where(found, np.log10((n[place] if len(n) else 0) + 0.5), 0.0)
        stops = np.flatnonzero(places == end) + 1
        starts = np.append(0, stops[:-1])
        return pd.DataFrame({
            "doc_id": row.ids, "n_tokens": stops - starts,
            "n_known": np.add.reduceat(found[places].astype(np.int64), starts),
            "logs": np.add.reduceat(logs[places], starts), "score": np.add.reduceat(np.log10(chance), starts),
            "others": [words[p[~found[p]]].astype(np.int64) for p in np.split(places, stops[:-1])]})

    blocks = cut_lineage(pack_texts(docs))
    scored = cut_lineage(blocks.groupBy("block").cogroup(look_up(blocks, model).groupBy("block")).applyInPandas(
        run, "doc_id string, n_tokens long, n_known long, logs double, score double, others array<long>")
        .withColumn("row", F.monotonically_increasing_id()))
    rest = scored.select("row", F.explode("others").alias("token")).join(model.rare, "token", "left") \
        .groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("sum"))
    share = float(np.log10(total + 0.5 * (distinct + 1)))
    return scored.drop("others").join(rest, "row", "left").select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("sum", F.lit(0.0)) - F.col("n_tokens") * share).alias("base_score"), "score")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by a model of those outside one fold of five."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(fold(F.col("doc_id")) == 1, F.lit(False))
    return score_documents(docs, train(docs.where(~held_out))).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
