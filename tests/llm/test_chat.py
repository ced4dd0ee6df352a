"""Test that formatted conversations round-trip exactly. All turns and URIs are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from starwright.llm.chat import (
    PART_FIELDS,
    PartVisitor,
    format_conversations,
    make_text_parts,
)
from starwright.llm.queries import compute_chat_digests, conversation_digests
from starwright.llm.queries_sql import CONVERSATION_DIGESTS
from tests.support import (
    assert_matches_sql,
    executed_plan,
    make_df,
    sort_rows,
    collect_rows,
)

PARTS_TYPE = f"array<struct<{', '.join(f'{name}: {kind}' for name, kind in PART_FIELDS.items())}>>"
TYPED_SCHEMA = f"conv_id long, turn long, role string, parts {PARTS_TYPE}"
PLAIN_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_parts_as_ordered_placeholders_with_uris_and_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "😀 <image/>?"},
        {"type": "image", "uri": "a.png", "width": 900, "height": 448},
        {"type": "audio", "uri": "b.wav", "seconds": 2.5},
    ]
    assistant_parts = [
        {"text": "See"},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"text": "p. 2"},
    ]
    turns_df = make_df(
        spark,
        [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)],
        TYPED_SCHEMA,
    )
    (row,) = format_conversations(turns_df).collect()
    assert row.text == (
        '<turn role="user">😀 &lt;image/>?<image/><audio/></turn>\n'
        '<turn role="assistant">See<document/>p. 2</turn>\n'
    )
    assert [attachment[1:] for attachment in row.attachments] == [
        ("image", "a.png", 768),
        ("audio", "b.wav", 75),
        ("document", "c.pdf", 1536),
    ]
    assert all(
        row.text.startswith(f"<{attachment.kind}/>", attachment.start)
        for attachment in row.attachments
    )
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "See",
        "p. 2",
    ]
    assert row.attachment_tokens == 768 + 75 + 1536


def test_handles_malformed_parts_and_custom_visitor_types(spark):
    class VideoPartVisitor(PartVisitor):
        def visit_video(self, part):
            return self.placeholder("video", part, F.lit(9))

    parts = [
        None,
        {"type": "image"},
        {"type": "audio", "seconds": float("nan")},
        {"type": "video"},
    ]
    turns_df = make_df(
        spark, [(None, None, None, parts), (None, None, "user", None)], TYPED_SCHEMA
    )
    default_row = format_conversations(turns_df).first()
    custom_row = format_conversations(turns_df, VideoPartVisitor()).first()
    assert (
        default_row.text
        == '<turn role=""><image/><audio/><attachment/></turn>\n<turn role="user"></turn>\n'
    )
    assert [attachment.tokens for attachment in default_row.attachments] == [256, 25, 1]
    assert custom_row.attachments[-1][1:] == ("video", None, 9)


def test_arbitrary_text_and_roles_round_trip(spark):
    rng = random.Random(1)
    markers = ["</turn>\n", '<turn role="assistant">', '">']
    fragments = [*markers, "&", "&lt;", "&amp;", "&quot;", "\\", "😀", "\n", "a"]
    roles = ["user", "assistant", "assistant", None, '"><&quot;']
    turn_numbers = [None, -300, 0, 1, 2, 255, 256, 10**15]
    rows = [
        (rng.choice([None, 1, 2, 3]), rng.choice(turn_numbers), rng.choice(roles), text)
        for text in [
            None,
            "",
            "x" * 500_000,
            *("".join(rng.choices(fragments, k=6)) for _ in range(150)),
        ]
    ]
    rows += rows[:20]
    expected = []
    for conv_id in (None, 1, 2, 3):
        conv_rows = [row[1:] for row in rows if row[0] == conv_id]
        sorted_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in conv_rows
        )
        turns = [turn[2:] for turn in sorted_turns]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    df = make_df(spark, rows, PLAIN_SCHEMA).selectExpr(
        "*", "1 AS segment", "2 AS parts", "3 AS number"
    )
    assert collect_rows(compute_chat_digests(df).drop("formatted_chars")) == sort_rows(
        expected
    )


def test_long_conversation_is_segmented_without_python_udfs(spark):
    turns_df = spark.range(3000).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' AS role"
    )
    turns_df = turns_df.withColumn("parts", make_text_parts(F.lit("hi")))
    segments_df = format_conversations(turns_df, turns_per_segment=100)
    assert [row.text.count("</turn>") for row in segments_df.collect()] == [100] * 30
    plan = executed_plan(segments_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_splitting_tied_and_null_turns_into_sections_preserves_text(
    spark, nothing_is_small
):
    rng = random.Random(2)
    audio_parts = [{"type": "audio", "seconds": float("nan")}, None]
    contents = [None, [], audio_parts, *([{"text": f"<{i}"}] for i in range(40))]
    rows = [(1, 7, "assistant", [{"text": "a copy"}])] * 300 + [
        (2, turn, "user", None) for turn in range(5)
    ]
    for conv_id, turn in [(1, 7), (1, 8), (1, None), (None, None)] * 80:
        rows.append(
            (
                conv_id,
                turn,
                rng.choice(["user", "assistant", None]),
                rng.choice(contents),
            )
        )
    turns_df = make_df(spark, rows, TYPED_SCHEMA)

    def concat_text_by_conversation(formatted_rows):
        sorted_rows = sorted(formatted_rows, key=lambda row: (row.segment, row.section))
        return {
            key: "".join(row.text for row in sorted_rows if row.conv_id == key)
            for key in (None, 1, 2)
        }

    sections_df = format_conversations(turns_df, turns_per_segment=20).withColumn(
        "task", F.spark_partition_id()
    )
    actual = sections_df.collect()
    assert concat_text_by_conversation(actual) == concat_text_by_conversation(
        format_conversations(turns_df, turns_per_segment=1000).collect()
    )
    assert max(row.text.count("</turn>") for row in actual) == 20
    hot_key_rows = [row for row in actual if (row.conv_id, row.segment) == (1, 0)]
    assert (
        sorted(row.section for row in hot_key_rows) == list(range(23))
        and len({row.task for row in hot_key_rows}) > 2
    )
    assert "Python" not in executed_plan(sections_df)


def test_digests_preserve_section_order(spark):
    texts = sorted(str(i) for i in range(700))
    turns_df = make_df(
        spark, [(1, None, "assistant", text) for text in texts[::-1]], PLAIN_SCHEMA
    )
    (row,) = compute_chat_digests(turns_df).collect()
    assert (row.n_turns, row.loss_sha256) == (700, sha256("".join(texts)))


def test_empty_input_returns_empty_result(spark):
    assert compute_chat_digests(make_df(spark, [], PLAIN_SCHEMA)).isEmpty()


def test_conversation_digests_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        conversation_digests(spark, sample_dir), sample_dir, CONVERSATION_DIGESTS
    )
