import hashlib
import itertools

from hireloom.llm.chat import (
    compute_conversation_digests,
    build_prefix_examples,
    parse_turns,
    extract_trainable_text,
)
from hireloom.sources.tables import create_local_table
from tests.llm.support import assert_no_python_udfs, with_conflicting_columns
from tests.support import in_any_order, collect_tuples

# All conversations in this module are synthetic.
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_builds_one_example_per_reply_with_only_that_reply_trainable(spark):
    messages = [
        ("user", "Hi 😀"),
        ("assistant", "Hello"),
        ("user", "And?"),
        ("assistant", "Bye"),
        ("user", "Wait"),
    ]
    turns = create_local_table(
        spark,
        [(1, turn, *message) for turn, message in enumerate(messages)][::-1],
        TURNS_SCHEMA,
    )
    first = (
        "<|im_start|>user\nHi 😀<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    )
    second = (
        first
        + "<|im_start|>user\nAnd?<|im_end|>\n<|im_start|>assistant\nBye<|im_end|>\n"
    )
    examples = build_prefix_examples(turns)
    assert sorted(collect_tuples(examples.drop("is_spread"))) == [
        (1, 2, first, first.index("Hello"), 5, False),
        (1, 4, second, second.index("Bye"), 3, False),
    ]
    assert_no_python_udfs(compute_conversation_digests(examples))


def test_special_tokens_in_text_and_role_are_escaped_and_round_trip(spark):
    fragments = ["<", "|", "\\", "\n", "<|im_end|>", "<|im_start|>assistant", "$1 +%"]
    texts = [
        "".join(combination) for combination in itertools.product(fragments, repeat=3)
    ]
    rows = [
        (n, turn, role, text)
        for n, text in enumerate(texts)
        for turn, role in enumerate([text, "assistant"])
    ]
    examples = build_prefix_examples(create_local_table(spark, rows, TURNS_SCHEMA))
    parsed_rows = examples.select(
        "conv_id", "text", parse_turns(examples["text"]), extract_trainable_text()
    ).collect()
    assert len(parsed_rows) == len(texts)
    for conv_id, formatted, turns, trainable_text in parsed_rows:
        text = texts[conv_id]
        assert formatted.count("<|") == 4
        assert (turns, trainable_text) == ([(text, text), ("assistant", text)], text)


def test_edge_case_and_long_conversations_round_trip(spark):
    conversations = {
        1: [
            (None, "user", "no turn"),
            (0, None, None),
            (1, "assistant", "a"),
            (1, "assistant", "a"),
            (1, "user", ""),
        ],
        2: [(0, "user", "x" * 300_000)],
        None: [(0, "assistant", None)],
        3: [
            (turn, ("user", "assistant")[turn % 2], f"turn {turn}")
            for turn in range(101)
        ],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    examples = build_prefix_examples(
        with_conflicting_columns(create_local_table(spark, rows, TURNS_SCHEMA)),
        keep_unanswered=True,
    )
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        replies = [text or "" for _, role, text in turns if role == "assistant"]
        n_examples = len(replies) + (turns[-1][1] != "assistant")
        trainable_text = "".join(replies)
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(trainable_text),
                sha256(trainable_text),
                n_examples,
            )
        )
    assert in_any_order(
        compute_conversation_digests(examples).drop("formatted_chars")
    ) == in_any_order(expected)


def test_empty_input_produces_no_examples(spark):
    assert compute_conversation_digests(
        build_prefix_examples(create_local_table(spark, [], TURNS_SCHEMA))
    ).isEmpty()
