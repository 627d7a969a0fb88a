"""Compute exact token counts without materializing the tokens.

Each task concatenates its texts and splits them into chunks. A chunk defines a mapping from the
tokenizer transducer's entry state to its exit state and the number of tokens emitted. These
mappings are computed for all chunks at once. Composing them is associative, so a parallel prefix
scan (Hillis and Steele, "Data parallel algorithms", 1986) gives the cumulative token count at each
chunk, and one long text parallelises as well as many short ones.
"""

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from martwright.llm.tasks import sizes_to_offsets, map_column, text_slices
from martwright.llm.transducer import END_SYMBOL, START_STATE, Transducer

_CHUNK_SYMBOLS = 128
_CHUNKS_PER_SCAN = 1 << 15

# A worker clears and rebuilds its cached transition table once it exceeds this size.
_MAX_TABLE_BYTES = 96 << 20

# Detects models that normalise text, handle spaces differently, lack byte fallback or are not BPE.
_VALIDATION_TEXT = (
    "  Unbelievably  tokenized\tﬁne Ｔext 1234 Zürich\r\n\U0001f9ec ththesh qzxjk <s> "
)


def count_tokens(
    docs: DataFrame, model_path: str, limit: int = 4096, text_column: str = "text"
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` columns, replacing any with the same names.

    ``n_tokens`` matches the SentencePiece count for the full text without BOS or EOS tokens;
    strings such as <s> are treated as plain text. Null text counts as zero bytes and zero tokens.
    Duplicate rows are preserved. The model must be BPE with byte fallback and no normalisation;
    otherwise the job fails.
    """
    model = Path(model_path).read_bytes()

    def count_batch(texts: pa.Array) -> pa.Array:
        slices = text_slices(texts, _CHUNK_SYMBOLS * _CHUNKS_PER_SCAN * 7 // 8)
        batches = (texts[rows].fill_null("").to_pylist() for rows in slices)
        return pa.array(
            np.concatenate(
                [token_counts(_compile_transducer(model), batch) for batch in batches]
            )
        )

    size_columns = {
        "n_bytes": F.zeroifnull(F.octet_length(text_column)).cast("bigint"),
        "n_tokens": map_column(F.col(text_column), count_batch, "bigint"),
    }
    return docs.withColumns(size_columns).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )


def token_counts(
    transducer: Transducer, texts: list[str], chunk_size: int = _CHUNK_SYMBOLS
) -> np.ndarray:
    """Return the number of tokens in each text."""
    inputs = [transducer.symbols(text) for text in texts]
    offsets = sizes_to_offsets(
        np.array([len(symbols) // chunk_size + 1 for symbols in inputs])
    )
    stream = np.full(offsets[-1] * chunk_size, END_SYMBOL, np.uint16)
    for start, symbols in zip((offsets * chunk_size).tolist(), inputs):
        stream[start : start + len(symbols)] = symbols
    chunks = stream.reshape(-1, chunk_size)

    prefix_sums = [np.zeros(1, np.int64)]
    state = START_STATE
    for scan_start in range(0, len(chunks), _CHUNKS_PER_SCAN):
        if state == START_STATE and transducer.table_bytes > _MAX_TABLE_BYTES:
            transducer.forget()
        counts, state = _scan(
            transducer, chunks[scan_start : scan_start + _CHUNKS_PER_SCAN], state
        )
        prefix_sums.append(prefix_sums[-1][-1] + counts)
    return np.diff(np.concatenate(prefix_sums)[offsets])


def _scan(
    transducer: Transducer, chunks: np.ndarray, state: int
) -> tuple[np.ndarray, int]:
    """Scan from ``state`` and return the cumulative token count per chunk and the final state."""
    entries, exits, counts = _state_maps(transducer, chunks, state)
    # Represent each exit state by its index in the next chunk's entry states.
    transitions = (exits[:, :, None] == entries[1:, None, :]).argmax(axis=2)
    stride = 1
    while stride < len(chunks):
        entry_idx = transitions[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], entry_idx, axis=1
        )
        transitions[stride:] = np.take_along_axis(
            transitions[stride:], entry_idx, axis=1
        )
        stride *= 2
    return counts[:, 0], int(entries[-1, transitions[-1, 0]])


def _state_maps(
    transducer: Transducer, chunks: np.ndarray, state: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return entry states, exit states and token counts, with one row per chunk.

    A chunk's mapping only needs to cover the previous chunk's possible exit states. BPE state
    rarely depends on more than one word of context, so the initial guess comes from that chunk's
    suffix. States are added until every exit state is an entry state of the next chunk. Unused
    state slots hold -1, and the entry states have an extra row for the end of the input.
    """
    suffixes = chunks[:, -max(chunks.shape[1] // 8, 1) :]
    candidates = np.append(
        state, transducer.run(np.full(len(chunks), START_STATE), suffixes)[0]
    )
    entries, exits, counts = [], [], []
    while (candidates >= 0).any():
        entries.append(candidates)
        exits.append(np.full(len(chunks), -1))
        counts.append(np.zeros(len(chunks), np.int64))
        active = np.flatnonzero(candidates[:-1] >= 0)
        exits[-1][active], counts[-1][active] = transducer.run(
            candidates[active], chunks[active]
        )
        candidates = _missing_entry_states(np.array(entries), np.array(exits))
    return np.column_stack(entries), np.column_stack(exits), np.column_stack(counts)


def _missing_entry_states(entries: np.ndarray, exits: np.ndarray) -> np.ndarray:
    """Return the next entry state to evaluate for each chunk, or -1 if there is none.

    In a long run of one character, the state always depends on where the run started. A state
    missing from one chunk is therefore also tried speculatively on the following chunks, with the
    lookahead doubling on each iteration.
    """
    is_known = (exits[:, None] == entries[:, 1:]).any(axis=1)
    missing = np.append(-1, np.where(is_known, -1, exits).max(axis=0))
    chunk_idx = np.arange(len(missing))
    last_missing = np.maximum.accumulate(np.where(missing >= 0, chunk_idx, 0))
    candidates = np.where(
        chunk_idx - last_missing < 2.0 ** (len(entries) - 1), missing[last_missing], -1
    )
    return np.where((entries == candidates).any(axis=0), -1, candidates)


@lru_cache(maxsize=1)
def _compile_transducer(model: bytes) -> Transducer:
    transducer = Transducer(model)
    prefixes = [_VALIDATION_TEXT[:end] for end in range(len(_VALIDATION_TEXT) + 1)]
    expected = map(
        len, SentencePieceProcessor(model_proto=model).encode(prefixes, num_threads=1)
    )
    if token_counts(transducer, prefixes).tolist() != list(expected):
        raise ValueError(
            "the model is not BPE with byte fallback and without normalisation"
        )
    return transducer
