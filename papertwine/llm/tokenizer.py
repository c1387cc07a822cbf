"""Counting tokens with a published vocabulary file."""

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# How byte-level BPE vocabularies that come as rank files split text before merging.
RANK_FILE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"
)
CHUNK_CHARS = 20_000

# That pattern always splits before the first and the last of a run of white space that something
# follows, so a cut there is free. A huge run then ends its piece, and needs no backtracking.
_SAFE_SPLIT_PATTERN = r"\Z|(?<=\S)(?=[ \t\r\n])|(?=[^\S\x1c-\x1f]\S)"
_CHUNK_PATTERN = re.compile(rf"(?s).{{1,{CHUNK_CHARS}}}+.*?(?:{_SAFE_SPLIT_PATTERN})")


@dataclass(frozen=True)
class Tokenizer:
    """A vocabulary, which travels with the tasks. Its ``version`` changes with its content."""

    version: str
    kind: str
    vocabulary: bytes = field(repr=False)

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> "Tokenizer":
        """A ``.tiktoken``, ``.json`` or ``.model`` file in ``folder``, else in TOKENIZER_DIR."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in _COUNTER_LOADERS:
            raise ValueError(f"unknown kind of vocabulary file: {name}")
        vocabulary = path.read_bytes()
        version = f"{path.stem}@{hashlib.sha256(vocabulary).hexdigest()[:8]}"
        return cls(version, path.suffix, vocabulary)

    def count(self, text: Column) -> Column:
        """The tokens of each whole text, 0 for null. Names of special tokens are ordinary text."""

        def count_tokens(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            counter = _COUNTER_LOADERS[self.kind](self.vocabulary)
            for column in columns:
                texts = (
                    value.as_py() or b"" for value in column.cast(pa.large_binary())
                )
                yield pa.array(
                    [counter(raw.decode(errors="replace")) for raw in texts], pa.int64()
                )

        return arrow_udf(count_tokens, "long")(text)


def _load_tiktoken_counter(vocabulary: bytes) -> Callable[[str], int]:
    """A long text is counted in pieces that end at the first free cut after ``PIECE_CHARS``."""
    import tiktoken

    entries = map(bytes.split, vocabulary.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: sum(
        len(encoding.encode_ordinary(piece)) for piece in _CHUNK_PATTERN.findall(text)
    )


def _load_huggingface_counter(vocabulary: bytes) -> Callable[[str], int]:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece_counter(vocabulary: bytes) -> Callable[[str], int]:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    return lambda text: len(processor.encode(text))


_COUNTER_LOADERS = {
    ".tiktoken": _load_tiktoken_counter,
    ".json": _load_huggingface_counter,
    ".model": _load_sentencepiece_counter,
}
