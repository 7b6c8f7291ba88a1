"""Token counts of whole texts under a tokenizer file, with bounded memory for texts of any length.

Long text is encoded in overlapping chunks. Two neighbouring chunks are spliced in their overlap at a boundary that both have
and from which both go on with the same token. In byte-pair encoding a token sequence is right if every pair of
neighbours is, and there each pair stands in one of the two chunks, so the splice equals encoding the text at once. Without
such a boundary the overlap is doubled.

Shorter texts are encoded whole. Where a tokenizer drops white space, their distinct words are laid out as one long text instead, and
each word is encoded once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from turnscope.functions.shipping import ship_module
from turnscope.llm.byte_bpe import small_batches
from turnscope.llm.tables import read_binary

CHUNK, OVERLAP = 50_000, 200
KNOWN_WORDS = 700_000


class TokenCounter:
    """Counts tokens without those that mark the beginning or end. Special strings within texts count as the library's default has it."""

    def __init__(self, definition: str):
        self.definition = definition
        self.known: dict[str, int] = {}

    def __getstate__(self) -> str:
        return self.definition

    def __setstate__(self, definition: str) -> None:
        self.__init__(definition)

    @property
    def tokenizer(self) -> Tokenizer:
        if not hasattr(self, "_tokenizer"):
            self._tokenizer = Tokenizer.from_str(self.definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
            self.longest_special = max((len(x.content) for x in self._tokenizer.get_added_tokens_decoder().values()), default=0)
        return self._tokenizer

    def chunk(self, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``text[start:end]`` and where in ``text`` each token starts."""
        found = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        return np.array(found.ids, np.int64), start + np.array([place[0] for place in found.offsets], np.int64)

    def encode(self, text: str, size: int = CHUNK, overlap: int = OVERLAP) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text of any length and where each token starts."""
        end = min(size, len(text))
        ids, starts = self.chunk(text, 0, end)
        done_ids, done_starts, begin = [], [], 0
        while end < len(text):
            shared = overlap
            while True:
                low = max(begin, end - shared)
                # A chunk that begins where the last one did repeats its tokens and needs no splice.
                # It grows with what is still open, so that blank stretches of any length take few chunks.
                after = min(len(text), end + max(size, end - low))
                new_ids, new_starts = self.chunk(text, low, after)
                clear = (low + self.longest_special, end - self.longest_special)
                if low == begin:
                    cut = (0, int(np.searchsorted(new_starts, starts[0])) if len(starts) else 0)
                else:
                    cut = splice(ids, starts, new_ids, new_starts, clear)
                if cut:
                    break
                shared *= 2
            done_ids.append(ids[:cut[0]])
            done_starts.append(starts[:cut[0]])
            ids, starts = new_ids[cut[1]:], new_starts[cut[1]:]
            begin, end = low, after
        return np.concatenate([*done_ids, ids]), np.concatenate([*done_starts, starts])

    @property
    def drops_white_space(self) -> bool:
        return not self.tokenizer.encode(" \n ", add_special_tokens=False).ids

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        short = [text for text in texts if len(text) <= CHUNK]
        counts = iter(self.count_by_words(short) if self.drops_white_space else self.count_whole(short))
        return [next(counts) if len(text) <= CHUNK else len(self.encode(text)[0]) for text in texts]

    def count_whole(self, texts: list[str]) -> list[int]:
        return [len(found.ids) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count_by_words(self, texts: list[str]) -> list[int]:
        """The same for tokenizers that drop white space, by the counts of single words."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        new = list(set().union(*split).difference(self.known)) if split else []
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = list(set().union(*split))
        begins = np.cumsum([0, *(len(word) + 1 for word in new)])
        starts = self.encode(" ".join(new))[1]
        self.known.update(zip(new, np.diff(np.searchsorted(starts, begins)).tolist(), strict=True))
        return [sum(map(self.known.__getitem__, words)) for words in split]


def splice(
    ids: np.ndarray, starts: np.ndarray, new_ids: np.ndarray, new_starts: np.ndarray, clear: tuple[int, int]
) -> tuple[int, int] | None:
    """Where to leave one chunk's tokens and go on with the next one's, or None.

    The token there is the same in both. It is neither the first of the new chunk, which may begin within a token, nor
    among the last two of the old one, which may have been cut off. It starts within the span ``clear``, out of reach of special
    strings that a chunk's edge cuts.
    """
    _, old, new = np.intersect1d(starts[:-2], new_starts[1:], return_indices=True)
    # Several tokens may start at one character; only places with one on each side are clear.
    same = (ids[old] == new_ids[new + 1]) & (starts[old + 1] > starts[old]) & (starts[old] > starts[old - 1]) & (old > 0)
    # The tokens before it agree as well, so that neighbours on both sides are known to be right.
    same &= (ids[old - 1] == new_ids[new]) & (starts[old] >= clear[0]) & (starts[old] < clear[1])
    found = np.flatnonzero(same)
    return (int(old[found[-1]]), int(new[found[-1]]) + 1) if len(found) else None


def count_tokens(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (of the text in UTF-8) and ``n_tokens`` of every row. Null texts count as empty and have none."""
    counter = TokenCounter(read_binary(docs.sparkSession, tokenizer_path).decode())
    shared = docs.sparkSession.sparkContext.broadcast(counter)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2):
            counts = shared.value.count([row or "" for row in batch.column(2).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())], [key, "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    kept = docs.select(key, size.alias("n_bytes"), F.col(text).alias("content"))
    return kept.mapInArrow(run, f"`{key}` {kept.schema[0].dataType.simpleString()}, n_bytes long, n_tokens long")


ship_module(__name__)
