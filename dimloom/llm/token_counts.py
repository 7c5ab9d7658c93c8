"""Token counts of whole texts, tokenising every distinct pre-token once."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.common import shared, small_batches, stored

if TYPE_CHECKING:
    from tokenizers import Tokenizer

_MARKS = b".,;:!?"
#: Distinct pre-tokens that a worker counts before it passes them on, and rows that it passes on at once.
_HELD, _ROWS = 150_000, 20_000


def load_tokenizer(definition: str) -> Tokenizer:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def ignores_case(tokenizer: Tokenizer) -> bool:
    return tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("AZ") == "az"


def splits_marks(tokenizer: Tokenizer) -> bool:
    """Whether punctuation after a letter or digit always begins a token of its own."""
    split = tokenizer.pre_tokenizer
    return split is not None and all([p for p, _ in split.pre_tokenize_str(f"{c}!?")] == [c, "!?"] for c in "a1")


def pre_tokens(word: bytes, split_marks: bool) -> tuple[bytes, ...]:
    """``word``, or what stands before its closing punctuation and that punctuation."""
    if split_marks and word[-1] in _MARKS:
        start = word.rstrip(_MARKS)
        if start and start[-1:].isalnum():
            return start, word[len(start) :]
    return (word,)


def piece_counts(tokenizer: Tokenizer, words: list[str], together: int = 256) -> np.ndarray:
    """The number of tokens of each word, tokenising many at once and telling them apart by where tokens begin."""
    counts = [np.empty(0, np.int64)]
    for i in range(0, len(words), together):
        group = words[i : i + together]
        # one at a time: a batch would start threads, each with memory of its own
        encoded = tokenizer.encode(" ".join(group), add_special_tokens=False)
        starts = np.cumsum([0, *[len(word) + 1 for word in group[:-1]]])
        begins = np.fromiter((begin for begin, _ in encoded.offsets), np.int64)
        counts.append(np.bincount(np.searchsorted(starts, begins, "right") - 1, minlength=len(group)))
    return np.concatenate(counts)


def _in_rows(columns: dict[str, list]) -> Iterator[pd.DataFrame]:
    size = len(next(iter(columns.values())))
    for i in range(0, size, _ROWS):
        yield pd.DataFrame({name: values[i : i + _ROWS] for name, values in columns.items()})


def count_tokens(docs: DataFrame, tokenizer_json: str, common_words: int = 1 << 21) -> DataFrame:
    """Count the tokens of each text as the ``tokenizers`` library does, without special tokens added.

    For tokenizers that drop white space: no token then spans two words, so a
    text has the sum of its words' tokens. If the tokenizer also ignores case and
    splits off punctuation, words that differ in these only share their
    pre-tokens. Each distinct pre-token of the corpus is tokenised once and only
    its number of tokens kept. Pre-tokens that make up at least one in
    ``common_words`` of all (so there are at most that many) are broadcast;
    counts of all rarer ones are joined.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8) and
    ``n_tokens``. NULL and empty texts have 0 of both. Other columns are not read.
    """
    spark = docs.sparkSession
    with open(tokenizer_json, encoding="utf-8") as file:
        definition = file.read()
    tokenizer = load_tokenizer(definition)
    ignore_case, split_marks = ignores_case(tokenizer), splits_marks(tokenizer)

    added = [token.content.lower().encode() for token in tokenizer.get_added_tokens_decoder().values()]

    def frequencies(raw: bytes) -> Counter[bytes]:
        lower = raw.lower() if ignore_case else raw
        # the strings of special tokens count as such in their own case only
        return Counter((raw if any(token in lower for token in added) else lower).split())

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def passed_on(found: Counter[bytes]) -> Iterator[pd.DataFrame]:
            parts: Counter[bytes] = Counter()
            for word, n in found.items():
                for part in pre_tokens(word, split_marks):
                    parts[part] += n
            return _in_rows({"word": list(parts), "n": list(parts.values())})

        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(frequencies((text or "").encode()))
                if len(found) > _HELD:
                    yield from passed_on(found)
                    found.clear()
        yield from passed_on(found)

    def tokenised(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(vocabulary.value)
        for batch in batches:
            yield batch.assign(pieces=piece_counts(tokenizer, [w.decode() for w in batch["word"]]))

    words = docs.select("text").mapInPandas(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    with small_batches(spark), shared(spark, definition) as vocabulary:
        pieces = stored(words.mapInPandas(tokenised, "word binary, n long, pieces long"), "word-pieces")
    total = pieces.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    is_common = F.col("n") * common_words >= total
    common = pieces.where(is_common).select("word", "pieces").toArrow()

    def by_document(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sizes = known.value
        for batch in batches:
            lengths, tokens, rare = [], [], {"row": [], "word": [], "n": []}
            for row, text in zip(batch["row"], batch["text"]):
                raw, total = (text or "").encode(), 0
                for word, n in frequencies(raw).items():
                    size = sizes.get(word)
                    if size is not None:
                        total += size * n
                        continue
                    for part in pre_tokens(word, split_marks):
                        size = sizes.get(part)
                        if size is not None:
                            total += size * n
                        else:
                            rare["row"].append(row)
                            rare["word"].append(part)
                            rare["n"].append(n)
                lengths.append(len(raw))
                tokens.append(total)
                if len(rare["row"]) > _ROWS:
                    for rows in _in_rows(rare):
                        yield rows.reindex(columns=fields)
                    rare = {"row": [], "word": [], "n": []}
            yield batch[["row", "doc_id"]].assign(n_bytes=lengths, word=None, n=tokens)[fields]
            for rows in _in_rows(rare):
                yield rows.reindex(columns=fields)

    fields = ["row", "doc_id", "n_bytes", "word", "n"]
    schema = f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, word binary, n long"
    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    with small_batches(spark), shared(spark, dict(zip(common["word"].to_pylist(), common["pieces"].to_pylist()))) as known:
        counts = stored(numbered.mapInPandas(by_document, schema), "document-words")
    # documents stay out of the join: all of them would meet under the word NULL
    rare = counts.where("word is not null").select("row", "word", "n")
    rest = rare.join(pieces.where(~is_common).select("word", "pieces"), "word").select(
        "row", F.lit(None).alias("doc_id"), F.lit(None).alias("n_bytes"), (F.col("n") * F.col("pieces")).alias("n")
    )
    return (
        counts.where("word is null")
        .select("row", "doc_id", "n_bytes", "n")
        .union(rest)
        .groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), F.sum("n").alias("n_tokens"))
        .drop("row")
    )
