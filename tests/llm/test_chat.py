"""Tests for chat layouts and the chat template. All conversations are synthetic."""

import json
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import array_max, col, lit, size

from fairlease.llm import chat_layouts
from fairlease.llm.chat_layouts import (
    Layout,
    TurnSource,
    extract_canonical_turns,
    records_from_json,
    records_from_table,
)
from fairlease.llm.chat_template import ChatTemplate, format_conversations
from fairlease.llm.queries import chat_digests
from tests.llm.support import assert_rows, sha256_hex, read_parquet_rows, table

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def parse_payloads(spark, payloads: list):
    rows = [
        (conv_id, json.dumps(item) if isinstance(item, dict | list) else item)
        for conv_id, item in enumerate(payloads)
    ]
    return records_from_json(
        table(spark, pa.schema({"conv_id": pa.int64(), "json": pa.string()}), rows),
        "json",
    )


def expected_digests(rows: list[tuple]) -> list[tuple]:
    result = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for cid, turn, role, text in rows
            if cid == conv_id
        )
        assistant_text = "".join(
            text for *_, role, text in turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        result.append(
            (
                conv_id,
                len(turns),
                sha256_hex(transcript),
                len(assistant_text),
                sha256_hex(assistant_text),
            )
        )
    return result


def test_normalizes_mixed_layouts_to_canonical_turns(spark):
    parts = [
        {"type": "text", "text": "Look"},
        {"type": "image", "url": "x"},
        {"type": "text", "text": " here"},
    ]
    payloads = [
        {
            "messages": [
                {"role": "user", "content": parts},
                {"role": "assistant", "content": None},
            ],
            "meta": {"a": 1},
        },
        {
            "system": "Be brief",
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Yo"},
            ],
        },
        {"instruction": "Add", "input": "1 and 2", "output": 3},
        {"instruction": "Wave", "input": "", "output": "o/", "system": None},
        {"completion": "b", "prompt": "a"},
        {"question": "Why?", "answer": "So."},
        {"role": "tool", "text": "42", "turn": 7},
        {"role": "model", "content": "Hm", "turn": 2},
        {"prompt": "no answer"},
        {"messages": []},
        [1, 2],
        "{broken",
        None,
    ]
    turns, unmatched = extract_canonical_turns(parse_payloads(spark, payloads))
    assert_rows(unmatched.select("conv_id"), [(conv_id,) for conv_id in range(8, 13)])
    assert_rows(
        turns.drop("of_record"),
        [
            *[(0, 0, "user", "Look here"), (0, 1, "assistant", "")],
            *[
                (1, 0, "system", "Be brief"),
                (1, 1, "user", "Hi"),
                (1, 2, "assistant", "Yo"),
            ],
            *[(2, 0, "user", "Add\n\n1 and 2"), (2, 1, "assistant", "3")],
            *[(3, 0, "user", "Wave"), (3, 1, "assistant", "o/")],
            *[(4, 0, "user", "a"), (4, 1, "assistant", "b")],
            *[(5, 0, "user", "Why?"), (5, 1, "assistant", "So.")],
            (6, 7, "tool", "42"),
            (7, 2, "assistant", "Hm"),
        ],
    )


def test_fingerprint_ignores_key_order_values_and_array_lengths(spark):
    message = {"role": "user", "content": "a"}
    payloads = [
        {"messages": [message]},
        {"messages": [{"content": "b", "role": "x"}, message]},
        {"other": {"x": 1}},
    ]
    assert_rows(
        chat_layouts.layout_catalogue(parse_payloads(spark, payloads)).drop(
            "fingerprint"
        ),
        [
            (
                ["messages", "messages[]", "messages[].content", "messages[].role"],
                2,
                "messages",
            ),
            (["other", "other.x"], 1, None),
        ],
    )


def test_custom_layout_reads_nested_typed_columns(spark):
    df = spark.sql(
        "SELECT 1L AS conv_id, struct(array(struct(struct('bot' AS name) AS who, 'Hi' AS said)) AS log) c"
    )
    layout = Layout(
        "logs",
        (TurnSource("said", role_path="who.name", each="c.log"),),
        {"bot": "assistant"},
    )
    assert_rows(
        extract_canonical_turns(records_from_table(df), [layout]).turns.drop(
            "of_record"
        ),
        [(1, 0, "assistant", "Hi")],
    )


def test_fingerprint_includes_deeply_nested_paths(spark):
    payloads = ['{"a":[' * 40 + f'{{"{leaf}":1}}' + "]}" * 40 for leaf in "xyx"]
    catalogue = chat_layouts.layout_catalogue(parse_payloads(spark, payloads))
    assert_rows(
        catalogue.select(array_max("paths"), "n_records"),
        [("a[]." * 40 + "x", 2), ("a[]." * 40 + "y", 1)],
    )


def test_preserves_record_order_within_conversation(spark):
    schema = pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "prompt": pa.string(),
            "response": pa.string(),
        }
    )
    rows = [
        (1, None, "z", "y"),
        (1, None, "b", "a"),
        (1, None, "b", "a"),
        (2, 900, "c", "d"),
        (2, 4, "f", "e"),
    ]
    parts = format_conversations(
        extract_canonical_turns(records_from_table(table(spark, schema, rows))).turns
    )
    parsed_rows = (
        parts.orderBy("conv_id", "part")
        .select(ChatTemplate().parse(col("formatted")).text)
        .collect()
    )
    assert "".join(text for (texts,) in parsed_rows for text in texts) == "zybabafecd"


def test_counts_records_without_matching_layout(spark):
    result = chat_digests(
        spark.sql("SELECT 1L AS conv_id, explode(array('a', 'b')) AS utterance")
    )
    assert_rows(result, [(1, 0, sha256_hex(""), 0, sha256_hex(""), 0, 2)])


def test_builds_formatted_text_and_loss_mask(spark):
    turns = table(
        spark,
        TURNS_SCHEMA,
        [(1, 1, "assistant", "🙂 </turn>"), (1, 0, "user", r"a\b <i>")],
    )
    expected = (
        "<turn>user<text>a\\b <i></turn>\n<turn>assistant<text>🙂 <\\/turn></turn>\n"
    )
    assert_rows(
        format_conversations(turns), [(1, 0, expected, [{"start": 52, "end": 62}])]
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[|go|]", "[|$1|]", "[.*]")]
)
def test_edge_case_and_adversarial_turns_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        template.opening,
        template.divider,
        template.closing,
        template.closing[1:],
        *"<[\\\\\n$é🙂 ",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    roles = ["user", "assistant", "assistant", None]
    rows = [
        (
            n % 40,
            n // 40 - 2,
            rng.choice([*roles, make_adversarial_text()]),
            make_adversarial_text(),
        )
        for n in range(600)
    ]
    rows += [(50, turn, "assistant", str(turn)) for turn in range(700)]
    rows += [
        (51, None, "user", None),
        (51, 3, "assistant", "b"),
        (51, 3, "assistant", "a"),
        (51, 3, "assistant", "a"),
    ]
    rows += [(None, 0, "assistant", "long " * 200_000), (None, None, None, None)]
    conflicting_cols = ("record", "layout", "part", "paths", "prompt", "response")
    turns = table(spark, TURNS_SCHEMA, rows).withColumns(
        dict.fromkeys(conflicting_cols, lit(1))
    )
    turns = turns.selectExpr(
        "*",
        "array(map(1, 2)) of_record",
        "interval 1 day wait",
        "null nothing",
        "now() seen",
    )
    assert_rows(
        chat_digests(turns, template).drop("formatted_chars", "n_unmatched"),
        expected_digests(rows),
    )


def test_splits_long_conversation_into_parts(spark):
    turns = table(spark, TURNS_SCHEMA, [(1, turn, "user", "") for turn in range(25)])
    parts = format_conversations(turns, turns_per_part=10)
    assert_rows(
        parts.select("part", size(ChatTemplate().parse(col("formatted")))),
        [(0, 10), (1, 10), (2, 5)],
    )


def test_generated_conversations_match_reference_without_python_udfs(spark, sample_dir):
    result = chat_digests(
        spark.read.parquet(f"{sample_dir}/conversations.parquet")
    ).drop("formatted_chars")
    assert_rows(
        result,
        [
            (*row, 0)
            for row in expected_digests(
                read_parquet_rows(sample_dir, "conversations", *TURNS_SCHEMA.names)
            )
        ],
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert re.search(r"hashpartitioning\(conv_id#\w+, part#", plan)


def test_empty_input_returns_no_rows(spark):
    assert chat_digests(table(spark, TURNS_SCHEMA, [])).count() == 0


@pytest.mark.parametrize(
    "markers",
    [("<a>", "<b>", "[c]"), ("<a", "<ab", "<c"), ("##", "#b", "#c"), ("<", "<b", "<c")],
)
def test_rejects_markers_that_cannot_be_escaped(markers):
    with pytest.raises(ValueError, match="Markers"):
        ChatTemplate(*markers)
