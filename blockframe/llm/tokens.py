"""Token counts and ids of whole texts from stored tokenizers."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockframe.llm.common import carries_other_columns, kept_by_worker, texts

# Known pre-tokens kept by a worker: about 150 MB of the most common ones.
# Rarer ones beyond are computed again when they return.
KNOWN = 900_000
SPACE_MARK = "▁"
PRE_TOKEN = re.compile(r"\n| +[^ \n]*|[^ \n]+")
WORD_END = re.compile(rb"(?<=[a-z])([,.])(?=\s)")


class PieceCounts(dict):
    """Pieces of each pre-token, worked out when first asked for.

    No piece of the model joins a character to a later space or touches a
    line end, so a text has the pieces of its pre-tokens: a line end, or spaces
    and the characters after them."""

    def __init__(self, model: str):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.model = SentencePieceProcessor(model_file=model)
        inner = [p for p in map(self.model.id_to_piece, range(self.model.vocab_size()))
                 if SPACE_MARK in p.lstrip(SPACE_MARK) or "\n" in p]
        if inner:
            raise ValueError(f"pieces that cross a space or line end: {inner[:3]}")

    def __missing__(self, token: str) -> int:
        # The model puts a space before each text it is given.
        if token == " ":
            count = 1
        elif token[0] == " ":
            count = len(self.model.encode(token[1:]))
        else:
            count = len(self.model.encode("\n" + token)) - 2
        if len(self) < KNOWN:
            self[token] = count
        return count

    def of(self, text: str) -> int:
        if not text:
            return 0
        found = Counter(PRE_TOKEN.findall(" " + text.replace(SPACE_MARK, " ")))
        return sum(n * self[token] for token, n in found.items())


@carries_other_columns
def count_tokens(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` to the rows of ``docs``, without the text.

    ``model`` is the path of a sentencepiece model that every worker can read.
    Each distinct pre-token is cut into pieces once per task and joined to
    the frequencies of a document's pre-tokens, so no list of ids arises.
    A null text counts as empty and has no tokens."""
    kept = [c for c in docs.columns if c != text and c.lower() not in {"n_bytes", "n_tokens"}]
    body = docs.select(*kept, F.coalesce(text, F.lit("")).alias("_text"))
    schema = docs.select(*kept, F.lit(0).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_tokens")).schema

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = kept_by_worker(("pieces", model), lambda: PieceCounts(model))
        for batch in batches:
            found = texts(batch, "_text")
            columns = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([len(t) for t in found], pa.int64()),
                 pa.array([pieces.of(t.decode()) for t in found], pa.int64())],
                names=[*kept, "n_bytes", "n_tokens"])

    return body.mapInArrow(count, schema)


class WordIds(dict):
    """Ids of each word, as little-endian 32-bit numbers, worked out when first asked for.

    The tokenizer drops white space and never joins what stands on both sides
    of it, so the ids of a text are those of its words in a row.  Case and a
    comma or full stop at the end of a word change nothing about the word's
    own ids, which leaves fewer distinct words to look up."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer)

    def __missing__(self, word: bytes) -> bytes:
        ids = b"".join(i.to_bytes(4, "little")
                       for i in self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        if len(self) < KNOWN:
            self[word] = ids
        return ids

    def of(self, text: bytes) -> bytes:
        if b"<|" not in text:  # special tokens count in lower case only
            text = WORD_END.sub(rb" \1", text.lower())
        return b"".join(map(self.__getitem__, text.split()))
