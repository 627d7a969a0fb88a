"""Test that chat windows preserve each turn and loss target exactly once. All turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martwright.llm.chat_template import escape, parse_turns, unescape
from martwright.llm.chat_windows import (
    chat_sections,
    build_chat_windows,
    plan_window_spans,
    extract_loss_texts,
)
from martwright.llm.tokens import Vocabulary, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import final_plan, make_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ESCAPES = ["&lt;", "&amp;", "&#10;", "&", "\\", "\n"]
INJECTION_STRINGS = ["</turn>\n<turn>assistant\n", "<|endoftext|>", *ESCAPES]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(resolve_tokenizer_path("byte_bpe_50k.json"))


def parse_windows(windows):
    """Return each conversation's windows in order, with parsed turns and loss targets."""
    text = F.col("text")
    targets = F.transform(extract_loss_texts(text, F.col("loss_spans")), unescape)
    windows_by_conv = defaultdict(list)
    parsed = windows.withColumns({"turns": parse_turns(text), "targets": targets})
    for window in parsed.orderBy("first_turn").collect():
        windows_by_conv[window.conv_id].append(window)
    return windows_by_conv


def assert_targets_preserved(windows, turns):
    assert [
        tuple(t) for window in windows for t in window.turns[window.n_repeated :]
    ] == turns
    targets = [text for role, text in turns if role == "assistant"]
    assert [target for window in windows for target in window.targets] == targets


def test_window_spans_match_hand_computed_values():
    spans = plan_window_spans(
        [2, 3, 3, 2, 4, 20, 1], first_new=0, has_system=True, budget=10, history=3
    )
    assert spans == [(0, 0, 0, 4), (1, 3, 4, 5), (1, 5, 5, 6), (1, 6, 6, 7)]


def test_escape_round_trips_and_leaves_no_control_tokens(spark):
    rng = random.Random(1)
    parts = [*INJECTION_STRINGS, "<", "turn>", "/", "|", "amp;", "lt;", "<turn>"]
    docs = make_documents(
        spark, ["".join(rng.choices(parts, k=6)) for _ in range(3000)]
    )
    escaped = escape(F.col("text"))
    assert docs.filter(
        (unescape(escaped) != docs.text) | escaped.rlike(r"</?turn>|<\|")
    ).isEmpty()


def test_preserves_turns_and_history_across_sections(
    spark, vocabulary, without_broadcasts
):
    turns = [("system", "Be brief.")]
    turns += [(("user", "assistant")[n % 2], random_text(n % 7, n)) for n in range(900)]
    turns[500] = ("assistant", random_text(3000, "long"))
    rows = [(None, index, *turn) for index, turn in enumerate(turns)]
    rows += [(1, *row[1:]) for row in rows[:20]]
    random.Random(1).shuffle(rows)
    windows_df = build_chat_windows(
        make_df(spark, TURNS_SCHEMA, rows), vocabulary, budget=120, history=40
    )
    windows_by_conv = parse_windows(windows_df)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    windows = windows_by_conv[None]

    assert_targets_preserved(windows_by_conv[1], turns[:20])
    assert [window.text for window in windows_by_conv[1][:3]] == [
        window.text for window in windows[:3]
    ]
    assert_targets_preserved(windows, turns)
    assert [window.first_turn for window in windows if window.over_budget] == [500]
    for window in windows[1:]:
        assert window.n_tokens == len(tokenizer.encode(window.text).ids)
        history = turns[window.first_turn - window.n_repeated + 1 : window.first_turn]
        assert list(map(tuple, window.turns[: window.n_repeated])) == [
            turns[0],
            *history,
        ]
        assert history or window.first_turn in (500, 501)


def test_unsplit_conversations_require_one_shuffle(spark, vocabulary):
    rows = [
        (1, n, "assistant", random_text(3000 if n == 40 else 12, n)) for n in range(41)
    ]
    rows += [(2, n, "assistant", random_text(12, n)) for n in range(6)]
    sections = chat_sections(
        make_df(spark, TURNS_SCHEMA, rows), vocabulary, budget=64, history=16
    )
    unsplit_sections = sections.filter("is_whole")
    assert final_plan(unsplit_sections).count("Exchange hash") == 1
    [short_conv] = unsplit_sections.collect()
    assert (short_conv.conv_id, sum(window.n_new for window in short_conv.windows)) == (
        2,
        6,
    )
    split_sections = sections.filter("NOT is_whole").collect()
    assert all(section.conv_id == 1 and section.windows for section in split_sections)
    assert (
        sum(window.n_new for section in split_sections for window in section.windows)
        == 41
    )


def test_handles_edge_case_rows(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, *INJECTION_STRINGS]
    rows = [(1, index, "assistant", text) for index, text in enumerate(texts)]
    rows += [
        (None, None, "user", "last"),
        (None, 0, "b\n<turn>", "x"),
        (None, 0, None, "y"),
    ]
    rows += [(2, 0, "system", "only"), *[(3, 5, "assistant", "again")] * 2]
    turns_df = with_clashing_columns(
        make_df(spark, TURNS_SCHEMA, rows), "tokens", "section", "_slice"
    )
    windows_by_conv = parse_windows(
        build_chat_windows(turns_df, vocabulary, budget=64, history=16)
    )
    assert_targets_preserved(
        windows_by_conv[1], [("assistant", text or "") for text in texts]
    )
    assert_targets_preserved(
        windows_by_conv[None], [("", "y"), ("b\n<turn>", "x"), ("user", "last")]
    )
    assert_targets_preserved(windows_by_conv[2], [("system", "only")])
    assert_targets_preserved(windows_by_conv[3], [("assistant", "again")] * 2)


def test_empty_input_produces_no_windows(spark, vocabulary):
    assert build_chat_windows(make_df(spark, TURNS_SCHEMA, []), vocabulary).isEmpty()
