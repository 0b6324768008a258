"""Byte-pair encoding with a compiled lexicon of frequent words and exact merging of all others."""

from __future__ import annotations

import atexit
import json
import os
import re
import shutil
import sys
import tempfile
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from ..session import cut_lineage
from ..tables import read_table
from .lexicon import compile_words, find_words

TOKENIZER_FILE = "word_bpe_49k.json"

# Frequent words that go into the lexicon at most; every other word is merged when it occurs.
LEXICON_WORDS = 150_000

# A text without spaces is one word; the driver holds the lexicon, so such words stay out of it.
LONGEST_WORD = 64

# Texts whose distinct words are looked up together.
TEXTS_AT_ONCE = 1_000


# White space as the vocabulary's pattern means it; str.split also cuts at the controls U+001C to U+001F.
WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_BLANKS = re.compile(f"[{WHITE_SPACE}]+")
_CONTROLS = re.compile("[\\x1c-\\x1f]")

NO_PAIR = 1 << 60


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def _members(category: str) -> str:
    """Ranges of all characters of a Unicode category such as L or N, as the tokenizers library knows them."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    runs = Split(Regex(f"\\p{{{category}}}+"), "removed", invert=True).pre_tokenize_str(characters)
    return "".join(f"\\U{ord(run[0]):08x}-\\U{ord(run[-1]):08x}" for run, _ in runs)


@lru_cache(maxsize=1)
def _word_pattern(pattern: str) -> re.Pattern:
    """The vocabulary's split pattern in the standard library's syntax."""
    for category in "LN":
        pattern = pattern.replace(f"\\p{{{category}}}", _members(category))
    return re.compile(pattern.replace("[[", "[").replace("]]", "]").replace("\\s", WHITE_SPACE))


def token_names(description: dict) -> dict[int, str]:
    """The string of every id, special tokens included."""
    special = {t["content"]: t["id"] for t in description["added_tokens"]}
    return {i: token for token, i in {**description["model"]["vocab"], **special}.items()}


class WordBpe:
    """A lower-casing byte-level BPE vocabulary whose words end in a suffix, read from its JSON description."""

    def __init__(self, description: dict):
        model = description["model"]
        ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in description["added_tokens"]}
        # Workers get the pattern spelled out, as naming all letters takes seconds.
        self.words = re.compile(description["word_pattern"]) if "word_pattern" in description else _word_pattern(
            description["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        letters = byte_letters()
        self.inner = np.array([ids[c] for c in letters])
        self.last = np.array([ids[c + model["end_of_word_suffix"]] for c in letters])
        pairs = np.array([(ids[a] << 32 | ids[b], rank, ids[a + b]) for rank, (a, b) in enumerate(model["merges"])])
        self.pairs, self.ranks, self.merged = pairs[np.argsort(pairs[:, 0])].T.copy()

    def split(self, text) -> list[str]:
        """A whole text in lower case, cut at white space and around special tokens."""
        if not isinstance(text, str):
            return []
        if self.specials and self.specials.search(text):
            found = []
            for i, part in enumerate(self.specials.split(text)):
                found += [part] if i % 2 else self.split(part)
            return found
        # Letters are put in lower case one by one, so a sigma that ends a word stays an ordinary one.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return [w for w in _BLANKS.split(text) if w] if _CONTROLS.search(text) else text.split()

    def merge(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all chunks in a row, and the number of ids of each.

        Each chunk falls into words of one kind of character.  In every word
        the pair learnt first is merged, wherever it stands from left to
        right, until no learnt pair is left; all words advance together.
        """
        words = [[w] if w.isalpha() or w in self.special else self.words.findall(w) for w in chunks]
        flat = [w.encode() for found in words for w in found]
        owner = np.repeat(np.arange(len(chunks)), [len(found) for found in words])
        lengths = np.fromiter(map(len, flat), np.int64, len(flat))
        ends = np.cumsum(lengths) - 1
        data = np.frombuffer(b"".join(flat), np.uint8)
        token, word = self.inner[data], np.repeat(np.arange(len(flat)), lengths)
        token[ends] = self.last[data[ends]]
        keep = np.ones(len(token), bool)
        for i, w in enumerate(flat):
            if w[:1] == b"<" and (known := self.special.get(w.decode())) is not None:
                keep[ends[i] - lengths[i] + 1:ends[i]] = False
                token[ends[i]] = known
        token, word = token[keep], word[keep]
        place = np.arange(len(token))
        done = [(place[:0], token[:0], word[:0])]
        while len(token):
            key = token[:-1] << 32 | token[1:]
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            rank = np.where((self.pairs[at] == key) & (word[:-1] == word[1:]), self.ranks[at], NO_PAIR)
            rank, at = np.append(rank, NO_PAIR), np.append(at, 0)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            going = best < NO_PAIR
            if not going.all():
                done.append((place[~going], token[~going], word[~going]))
                token, word, place, rank, at, best = (x[going] for x in (token, word, place, rank, at, best))
            hit = rank == best
            # Where a pair overlaps itself, as in a run of one letter, every other one is merged.
            since = np.arange(len(hit))
            run = since - np.maximum.accumulate(np.where(hit, -1, since))
            hit &= run % 2 == 1
            token = np.where(hit, self.merged[at], token)
            stays = np.append(True, ~hit[:-1]) if len(hit) else hit
            token, word, place = token[stays], word[stays], place[stays]
        place, token, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(place)
        return token[order].astype(np.int32), np.bincount(owner[word], minlength=len(chunks))


class Encoder:
    """Encodes many texts together, looking each distinct chunk up once."""

    def __init__(self, bpe: WordBpe, arcs: np.ndarray, starts: np.ndarray, ids: np.ndarray):
        self.bpe, self.arcs, self.starts, self.ids = bpe, arcs, starts, ids

    def encode(self, texts: list) -> list[np.ndarray]:
        split = [self.bpe.split(text) for text in texts]
        number = dict.fromkeys(w for words in split for w in words)
        number = dict(zip(number, range(len(number))))
        places = find_words(self.arcs, [w.encode() for w in number])
        merged, sizes = self.bpe.merge([word for word, place in zip(number, places.tolist()) if place < 0])
        flat = np.concatenate([self.ids, merged])
        start = self.starts[places]
        length = self.starts[places + 1] - start
        unseen = places < 0
        start[unseen], length[unseen] = len(self.ids) + np.cumsum(sizes) - sizes, sizes
        found = []
        for words in split:
            own = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
            n = length[own]
            before = np.cumsum(n) - n
            found.append(flat[np.repeat(start[own] - before, n) + np.arange(int(n.sum()))])
        return found


def frequent_words(docs: DataFrame, bpe: WordBpe, limit: int) -> list[str]:
    """The most frequent words over all documents, down to a count at which no more than ``limit`` are left.

    Words of more than LONGEST_WORD characters are left to the encoder, which merges any word that the lexicon lacks.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = Counter()
            for text in batch["text"]:
                words.update(w for w in bpe.split(text) if len(w) <= LONGEST_WORD)
            yield pd.DataFrame({"word": pd.Series(list(words), dtype=object),
                                "n": pd.Series(list(words.values()), dtype="int64")})

    counts = cut_lineage(docs.select("text").mapInPandas(count, "word string, n long")
                         .groupBy("word").agg(F.sum("n").alias("n")))
    level = F.floor(F.log2("n") * 8)
    lowest, kept = None, 0
    for r in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        kept += r["count"]
        if kept > limit:
            break
        lowest = r["level"]
    return [r.word for r in counts.where(level >= lowest).select("word").collect()] if lowest is not None else []


class Tokenizer:
    """Encodes documents with a compiled lexicon.

    The lexicon and the vocabulary are files that Spark hands to every
    executor, also to those that join later; workers map the lexicon into
    memory and so share one copy.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str, words: list[str]):
        with open(tokenizer_path, encoding="utf-8") as file:
            description = json.load(file)
        bpe = WordBpe(description)
        words = sorted({w for w in words if w not in bpe.special}, key=str.encode)
        ids, sizes = bpe.merge(words)
        starts = np.concatenate([[0], np.cumsum(sizes), [len(ids)]])
        self.name = f"lexicon-{uuid.uuid4().hex}"
        # Spark serves the files from this folder of the driver as long as the session lives.
        folder = tempfile.mkdtemp(prefix="lexicon-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
        for part, data in (("arcs", compile_words([w.encode() for w in words])), ("starts", starts), ("ids", ids)):
            np.save(os.path.join(folder, f"{self.name}-{part}.npy"), data)
            spark.sparkContext.addFile(os.path.join(folder, f"{self.name}-{part}.npy"))
        with open(os.path.join(folder, f"{self.name}.json"), "w", encoding="utf-8") as file:
            json.dump({**description, "word_pattern": bpe.words.pattern}, file)
        spark.sparkContext.addFile(file.name)

    def encode(self, docs: DataFrame) -> DataFrame:
        """(doc_id, ids, decoded): token ids of each whole text, none for an empty or missing one, and their tokens.

        ``decoded`` joins the tokens, special ones included, by spaces.  Rows
        leave a worker TEXTS_AT_ONCE at a time, which bounds its memory.
        """
        name = self.name

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            with open(SparkFiles.get(f"{name}.json"), encoding="utf-8") as file:
                description = json.load(file)
            parts = [np.load(SparkFiles.get(f"{name}-{part}.npy"), mmap_mode="r") for part in ("arcs", "starts", "ids")]
            encoder, tokens = Encoder(WordBpe(description), *parts), token_names(description)
            for batch in batches:
                for start in range(0, len(batch), TEXTS_AT_ONCE):
                    rows = batch.iloc[start:start + TEXTS_AT_ONCE]
                    ids = encoder.encode(rows["text"].tolist())
                    decoded = [" ".join(map(tokens.__getitem__, x.tolist())) for x in ids]
                    yield pd.DataFrame({"doc_id": rows["doc_id"], "ids": pd.Series(ids, rows.index, dtype=object),
                                        "decoded": pd.Series(decoded, rows.index, dtype=object)})

        kind = docs.schema["doc_id"].dataType.simpleString()
        return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, ids array<int>, decoded string")


def build_tokenizer(docs: DataFrame, tokenizer_path: str | None = None, lexicon_words: int = LEXICON_WORDS) -> Tokenizer:
    """A tokenizer whose lexicon holds the most frequent words of ``docs``.

    ``tokenizer_path`` defaults to word_bpe_49k.json in the folder that
    TOKENIZER_DIR names.  The lexicon changes speed, never a result.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        bpe = WordBpe(json.load(file))
    return Tokenizer(docs.sparkSession, path, frequent_words(docs, bpe, lexicon_words))


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """(doc_id, ids, decoded) for every document, in one pass after the lexicon is built."""
    return build_tokenizer(docs, tokenizer_path).encode(docs)


def token_digests(docs: DataFrame) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the text decoded from them."""
    return encode_documents(docs).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_digests(read_table(spark, data_dir, "documents"))
