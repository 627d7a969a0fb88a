"""Token ids of documents, cut into pieces that fit a training sequence."""

import os
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martwright.llm.tasks import (
    Batches,
    bounded_slices,
    sizes_to_offsets,
    from_byte_buffer,
    map_batches,
    map_texts,
    to_byte_buffer,
    split_text_batches,
)
from martwright.llm.worker_memory import cached_for_stage

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# A worker remembers the ids of this many words, of at most so many bytes: about 80 MB.
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 40

_SLICE_BYTES = 2 << 20
_BYTES_PER_CALL = 1 << 16

# Holds every kind of place at which a text is cut into words, and some at which it must not be.
_VALIDATION_TEXT = (
    "A word, it's 12. e.g., THE  end... \n\t x  é, ́ 日本 語. a.b,c (d) ,e <|x|> "
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(folder, name)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer of the ``tokenizers`` library. Executors get its content, not its path."""

    definition: str
    # How ids are stored: a NumPy type, by default little-endian and unsigned with 32 bits.
    id_type: str = "<u4"
    # Whether the strings of special tokens count as ordinary text where a text holds them.
    plain_specials: bool = False

    @classmethod
    def load(
        cls, path: str, id_type: str = "<u4", plain_specials: bool = False
    ) -> "Vocabulary":
        """Read a tokenizer file, and check that ``id_type`` can hold its ids."""
        with open(path, encoding="utf-8") as file:
            definition = file.read()
        if Tokenizer.from_str(definition).get_vocab_size() > np.iinfo(id_type).max + 1:
            raise ValueError(f"the ids of {path} do not fit the type {id_type}")
        return cls(definition, id_type, plain_specials)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``texts`` without added tokens, laid end to end, and their bounds."""
        return _get_encoder(self).encode(texts)

    def count(self, text: Column) -> Column:
        """The number of tokens of ``text``, 0 for null."""
        return map_texts(
            text, lambda texts: pa.array(np.diff(self.encode(texts)[1])), "bigint"
        )


def tokenize_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Each document's ids, followed by ``end_id``, cut after every ``capacity`` ids.

    One row for each piece: the integer ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``doc_tokens`` and the binary ``ids``. A null or empty text is the end id alone.
    Every row counts, whether its id is null or repeated. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")

    def cut(batches: Batches) -> Batches:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            ids, bounds = vocabulary.encode(batch["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            sizes = np.diff(bounds) + 1
            pieces = -(-sizes // capacity)
            owners = np.repeat(np.arange(len(sizes)), pieces)
            starts = (
                np.arange(len(owners)) - sizes_to_offsets(pieces)[owners]
            ) * capacity
            lengths = np.minimum(sizes[owners] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(owners),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": sizes[owners],
                    "ids": from_byte_buffer(
                        ids, sizes_to_offsets(lengths) * ids.itemsize
                    ),
                }
            )

    texts = docs.select(F.col(id_column).cast("bigint"), text_column).toDF(
        "doc_id", "text"
    )
    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_batches(texts, cut, schema)


class _CachingEncoder:
    """Gives the tokenizer's ids, but asks it about each word once rather than each time it comes.

    That holds for tokenizers that split at spaces and punctuation themselves. One that gives other
    ids for the probe text when asked word by word gets whole texts.
    """

    def __init__(self, vocabulary: Vocabulary):
        # A task owns one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = vocabulary.plain_specials
        self._id_type = np.dtype(vocabulary.id_type)
        self._known: dict[bytes, bytes] = {}
        self._by_word = True
        probe = _VALIDATION_TEXT + " ".join(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        self._by_word = [self.encode(pa.array([probe]))[0].tobytes()] == self._ask(
            [probe.encode()]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_bounds = to_byte_buffer(texts)
        is_cut = _word_starts(data) if self._by_word else np.zeros(len(data) + 1, bool)
        is_cut[text_bounds] = True
        cuts = np.flatnonzero(is_cut)
        words = from_byte_buffer(data, cuts).dictionary_encode()
        encoded = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, bounds = to_byte_buffer(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        bounds = bounds[np.searchsorted(cuts, text_bounds)] // self._id_type.itemsize
        return np.frombuffer(ids, self._id_type), bounds

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        unknown = [place for place, ids in enumerate(encoded) if ids is None]
        if len(self._known) + len(unknown) > _MAX_CACHED_WORDS:
            # The words that came first are mostly the frequent ones.
            self._known = dict(islice(self._known.items(), _MAX_CACHED_WORDS * 2 // 3))
        for place, ids in zip(unknown, self._ask([words[place] for place in unknown])):
            encoded[place] = ids
            if len(words[place]) <= _MAX_CACHED_WORD_BYTES:
                self._known[words[place]] = ids
        return encoded

    def _ask(self, words: Sequence[bytes]) -> list[bytes]:
        encoded = []
        for part in bounded_slices(
            np.fromiter(map(len, words), np.int64), _BYTES_PER_CALL
        ):
            texts = [word.decode(errors="replace") for word in words[part]]
            found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            lists = [encoding.ids for encoding in found]
            ids = np.fromiter(chain.from_iterable(lists), self._id_type)
            bounds = (
                sizes_to_offsets(np.fromiter(map(len, lists), np.int64)) * ids.itemsize
            )
            encoded.extend(from_byte_buffer(ids, bounds).to_numpy(zero_copy_only=False))
        return encoded


_get_encoder = cached_for_stage(_CachingEncoder)


def _word_starts(data: bytes) -> np.ndarray:
    """Marks each space next to a printable ASCII character, and each . or , after a letter."""
    codes = np.frombuffer(b"\0" + data + b"\0\0", np.uint8)
    before = codes[:-2]
    here = codes[1:-1]
    after = codes[2:]
    beside_printable = (before - ord("!") < 94) | (after - ord("!") < 94)
    after_letter = (before | 0x20) - ord("a") < 26
    is_mark = (here == ord(".")) | (here == ord(","))
    return ((here == ord(" ")) & beside_printable) | (is_mark & after_letter)
