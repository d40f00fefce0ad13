"""Token counts of whole texts under a SentencePiece BPE model.

No piece of such a model has a space after another character, so merges never
reach over the start of a run of spaces.  A text can thus be cut there into
pre-tokens, and its token count is the sum of theirs.  Two tiers answer for a
pre-token: a table of the corpus's frequent ones, which is broadcast, and each
worker's cache of those it had to encode.  Pre-tokens never pass a shuffle; only
each task's short list of frequent ones does.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.common import id_and_text, in_batches, rows_of

SPACES_AND_WORD = re.compile(" +[^ ]*")


def pre_tokens(text: str) -> list[str]:
    """The parts of a text that are encoded independently, each without its first space.

    The model puts a space before a text and treats U+2581 as a space.  ``''`` stands for a
    single space at the end of the text.
    """
    if not text:
        return []
    text = text.replace("▁", " ")
    if "  " not in text and text[0] != " " and text[-1] != " ":
        return text.split(" ")
    return [part[1:] for part in SPACES_AND_WORD.findall(" " + text)]


def load_model(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The model, once it is certain that cutting before spaces is exact for it."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    space = "▁"
    if any(space in processor.id_to_piece(i).lstrip(space) for i in range(processor.vocab_size())):
        raise ValueError("the model has pieces that reach over a space; it can't be counted by words")
    if processor.encode("a  b", out_type=str)[0] != space + "a" or len(processor.encode(" ")) != 1:
        raise ValueError("the model changes white space; it can't be counted by words")
    return processor


def frequent_pre_tokens(texts: DataFrame, size: int, per_task: int = 20_000) -> list[str]:
    """About the ``size`` most frequent pre-tokens of all texts (column ``text``).

    Each task counts all its pre-tokens, forgetting the rarest when there are too many, and
    reports its ``per_task`` most frequent ones.  The list decides speed only, never results.
    """
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for (text,) in rows_of(batches, "text"):
            counts.update(pre_tokens(text))
            if len(counts) > 20 * per_task:
                counts = Counter(dict(counts.most_common(5 * per_task)))
        top = ((w, n) for w, n in counts.most_common(per_task) if n > 1 and len(w) <= 64)
        yield from in_batches(top, schema, size=per_task)

    found = texts.mapInArrow(summarise, "word string, n long")
    top = found.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return [r.word for r in top.collect()]


def count_tokens(docs: DataFrame, model_file: str, *, id_col: str = "doc_id", text_col: str = "text",
                 frequent: int = 65_536, cached: int = 250_000) -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``.

    Counts are those of ``encode(text)`` without begin or end tokens.  A NULL or empty text has 0
    bytes and 0 tokens; repeated rows and NULL ids each give a row.  ``frequent`` bounds the
    broadcast table and ``cached`` each worker's cache, in pre-tokens.
    """
    spark = docs.sparkSession
    texts = id_and_text(docs, id_col, text_col)
    with open(model_file, "rb") as f:
        model = f.read()
    processor = load_model(model)
    words = frequent_pre_tokens(texts.select("text"), frequent)
    lengths = [len(ids) for ids in processor.encode(words, num_threads=1)] if words else []
    table = spark.sparkContext.broadcast((pa.array(words, pa.string()), pa.array(lengths, pa.int32())))
    shared_model = spark.sparkContext.broadcast(model)
    kind = texts.schema["id"].dataType.simpleString()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = sentencepiece.SentencePieceProcessor(model_proto=shared_model.value)
        words, lengths = table.value
        first = dict(zip(words.to_pylist(), lengths.to_pylist(), strict=True)) | {"": 1}
        known = dict(first)
        for batch in batches:
            n_bytes, n_tokens = [], []
            for (text,) in rows_of([batch], "text"):
                parts = pre_tokens(text)
                found = list(map(known.get, parts))
                if None in found:
                    missing = list({p for p, n in zip(parts, found, strict=True) if n is None})
                    if len(known) + len(missing) > len(first) + cached:
                        known = dict(first)
                    new = dict(zip(missing, map(len, encoder.encode(missing, num_threads=1)),
                                   strict=True))
                    n = sum(new[p] if n is None else n for p, n in zip(parts, found, strict=True))
                    if len(new) <= cached:
                        known.update(new)
                else:
                    n = sum(found)
                n_bytes.append(len(text.encode()))
                n_tokens.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64())],
                names=["id", "n_bytes", "n_tokens"])

    return (texts.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
            .withColumnRenamed("id", id_col))
