"""Split conversations into training windows of whole turns within a token budget.

Window boundaries come from prefix sums of the turns' token counts. Each window starts with the
system turn, repeats a limited history as context, and adds as many new turns as fit. The loss mask
covers only new assistant turns, so each is a training target exactly once.

Windows are planned within *sections* of a few dozen windows. Most conversations fit in one section
and need one shuffle. Longer ones, of any length, are split using range-partitioned prefix sums.
"""

from bisect import bisect_left, bisect_right
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.chat_template import TURN_END, escape, turn_header
from martwright.llm.tasks import ROW_BYTES, map_column
from martwright.llm.tokens import Vocabulary
from martwright.operators.joins import lookup_join, materialize_sized, salted_join
from martwright.operators.sequences import running_totals
from martwright.sources.scratch import materialize, releases_scratch

_WINDOWS_PER_SECTION = 32

# Slice a section's turns into the repeated (context) turns and new turns of each window.
_WINDOW_TURNS_SQL = """
    transform(spans, s -> struct(
        slice(turns, 1, s[0]) || slice(turns, s[1] + 1, s[2] - s[1]) AS repeated,
        slice(turns, s[2] + 1, s[3] - s[2]) AS new))
"""

# Character span of each new assistant turn's text in window w, from the preceding turns' lengths.
_LOSS_SPANS_SQL = f"""
    aggregate(
        w.new,
        struct(length(array_join(w.repeated.turn, '')) AS chars,
               CAST(array() AS array<struct<start: int, length: int>>) AS spans),
        (so_far, t) -> struct(
            so_far.chars + length(t.turn) AS chars,
            if(t.role = 'assistant',
               array_append(so_far.spans, struct(
                   so_far.chars + instr(t.turn, '\\n') AS start,
                   length(t.turn) - instr(t.turn, '\\n') - {len(TURN_END)} AS length)),
               so_far.spans) AS spans)
    ).spans
"""

_TOKEN_COUNT_SQL = (
    "aggregate(w.repeated.tokens || w.new.tokens, 0L, (total, n) -> total + n)"
)


def build_chat_windows(
    conversations: DataFrame,
    vocabulary: Vocabulary,
    budget: int = 2048,
    history: int = 512,
) -> DataFrame:
    """Build training windows from rows of conv_id, turn, role and text. Return one row per window:

    - ``conv_id``, and ``first_turn``: the number of turns before the window's first new turn;
    - ``text``: ``n_repeated`` context turns followed by ``n_new`` new turns;
    - ``loss_spans``: the 0-based ``start`` and the ``length`` of each target, in code points;
    - ``n_tokens``: the total over its turns, and ``over_budget``: whether that exceeds ``budget``.

    A first turn with the role 'system' is repeated in every window, and ``history`` limits the
    tokens of the other repeated turns. Turns are never truncated: one that does not fit with the
    system turn gets its own over-budget window. A null role or text is treated as empty, and null
    is a valid conv_id. Rows are ordered by turn (nulls last), then by role and text; duplicate rows
    are separate turns. Other columns are ignored. ``conversations`` is scanned up to three times.
    """
    sections = chat_sections(conversations, vocabulary, budget, history)
    return sections.select("conv_id", F.inline_outer("windows"))


@releases_scratch
def chat_sections(
    conversations: DataFrame,
    vocabulary: Vocabulary,
    budget: int = 2048,
    history: int = 512,
) -> DataFrame:
    """Like ``build_chat_windows``, but return one row per section: conv_id and its ``windows``.

    ``windows`` is ordered and non-empty. If ``is_whole`` is true, it holds all the conversation's
    windows, so conversation-level processing needs no further shuffle.
    """
    if not 0 <= history < budget:
        raise ValueError("the history must be at least 0 and less than the budget")
    sections = _build_sections(
        conversations, vocabulary, budget * _WINDOWS_PER_SECTION, history
    )
    metadata = F.struct(
        F.col("turns.tokens"), F.col("turns.is_new"), F.col("turns")[0].is_system
    )
    plan_spans = partial(_plan_section_windows, budget=budget, history=history)
    window_sql = f"""struct(
        w.new[0].number - 1 AS first_turn,
        array_join(w.repeated.turn || w.new.turn, '') AS text,
        size(w.repeated) AS n_repeated,
        size(w.new) AS n_new,
        {_LOSS_SPANS_SQL} AS loss_spans,
        {_TOKEN_COUNT_SQL} AS n_tokens,
        {_TOKEN_COUNT_SQL} > {budget} AS over_budget)"""
    with_spans = sections.withColumn(
        "spans", map_column(metadata, plan_spans, "array<array<int>>")
    )
    windows_sql = f"transform({_WINDOW_TURNS_SQL}, w -> {window_sql}) AS windows"
    return with_spans.selectExpr("conv_id", "is_whole", windows_sql)


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Return the substrings of a window's text covered by the loss mask, still escaped."""
    return F.transform(
        loss_spans, lambda span: text.substr(span["start"] + 1, span["length"])
    )


def plan_window_spans(
    token_counts: list[int], first_new: int, has_system: bool, budget: int, history: int
) -> list[tuple[int, int, int, int]]:
    """Compute the window spans that cover the turns from ``first_new`` onwards.

    Each span holds a flag (1 if it repeats the system turn, else 0), the index of its first history
    turn, the index of its first new turn, and its exclusive end index.
    """
    offsets = [0, *accumulate(token_counts)]
    spans = []
    start = first_new
    while start < len(token_counts):
        n_system = int(has_system and start > 0)
        capacity = budget - offsets[n_system]
        min_offset = max(offsets[start] - history, offsets[start + 1] - capacity)
        history_start = bisect_left(offsets, min_offset, n_system, start)
        stop = max(
            bisect_right(offsets, offsets[history_start] + capacity) - 1, start + 1
        )
        spans.append((n_system, history_start, start, stop))
        start = stop
    return spans


def _build_sections(
    df: DataFrame, vocabulary: Vocabulary, size: int, history: int
) -> DataFrame:
    """Build each section's ordered ``turns``: the system turn, prior history, then its own."""
    filled_cols = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    # Wrap the join key in a struct to make the join null-safe.
    df = df.select(
        F.struct("conv_id").alias("conversation"), "conv_id", "turn", *filled_cols
    )
    total_bytes = F.sum(
        F.octet_length("role") + F.octet_length("text") + ROW_BYTES
    ).alias("bytes")
    conversation_sizes = df.groupBy("conversation").agg(total_bytes)
    oversized = materialize_sized(
        conversation_sizes.filter(F.col("bytes") > size).drop("bytes")
    )

    def join_and_count_tokens(how: str) -> DataFrame:
        token_count = vocabulary.count(_format_turn(F.col("role"), F.col("text")))
        return lookup_join(df, oversized, ["conversation"], how).withColumn(
            "tokens", token_count
        )

    unsplit = _group_by_conversation(join_and_count_tokens("left_anti")).withColumn(
        "is_whole", F.lit(True)
    )
    if oversized.is_empty:
        return unsplit
    split = _split_into_sections(
        _with_cumulative_tokens(join_and_count_tokens("left_semi")), size, history
    )
    return unsplit.union(split.withColumn("is_whole", F.lit(False)))


def _format_turn(role: Column, text: Column) -> Column:
    return F.concat(turn_header(role), escape(text), F.lit(TURN_END))


def _group_by_conversation(turns: DataFrame) -> DataFrame:
    def build_turn_struct(turn: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).cast("bigint").alias("number"),
            turn.tokens.alias("tokens"),
            turn.role.alias("role"),
            _format_turn(turn.role, turn.text).alias("turn"),
            ((index == 0) & (turn.role == "system")).alias("is_system"),
            F.lit(True).alias("is_new"),
        )

    sorted_turns = F.expr(
        "sort_array(collect_list(struct(turn IS NULL, turn, role, text, tokens)))"
    )
    return turns.groupBy("conv_id").agg(
        F.transform(sorted_turns, build_turn_struct).alias("turns")
    )


def _with_cumulative_tokens(turns: DataFrame) -> DataFrame:
    """Format each ``turn`` and add its 1-based ``number`` and cumulative token count, ``end``."""
    order_by = [F.asc_nulls_last("turn"), "role", "text"]
    sum_cols = {"number": F.lit(1), "end": F.col("tokens")}
    return materialize(
        running_totals(materialize(turns), order_by, sum_cols, ["conv_id"])
        .withColumn("turn", _format_turn(F.col("role"), F.col("text")))
        .withColumn("is_system", F.expr("number = 1 AND role = 'system'"))
        .drop("text")
    )


def _split_into_sections(turns: DataFrame, size: int, history: int) -> DataFrame:
    section_sql = f"(end - tokens) div {size}"
    section_ids = F.expr(
        f"array_distinct(array({section_sql}, (end + {history}) div {size}))"
    )
    section_turns = turns.withColumn("section", F.explode(section_ids))
    later_sections = (
        turns.selectExpr("conversation", f"{section_sql} AS section")
        .filter("section > 0")
        .distinct()
    )
    system_turns = salted_join(
        later_sections, turns.filter("is_system"), ["conversation"], "inner"
    )
    turn_sql = f"struct(number, tokens, role, turn, is_system, section = {section_sql} AS is_new)"
    return (
        section_turns.filter("NOT is_system OR section = 0")
        .unionByName(system_turns)
        .groupBy("conv_id", "section")
        .agg(F.expr(f"sort_array(collect_list({turn_sql})) AS turns"))
        .filter("exists(turns, t -> t.is_new)")
        .drop("section")
    )


def _plan_section_windows(outlines: pa.Array, budget: int, history: int) -> pa.Array:
    spans = [
        plan_window_spans(
            token_counts, is_new.count(False), has_system, budget, history
        )
        for token_counts, is_new, has_system in zip(
            *(field.to_pylist() for field in outlines.flatten())
        )
    ]
    return pa.array(spans, pa.list_(pa.list_(pa.int32())))
