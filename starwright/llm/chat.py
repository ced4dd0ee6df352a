"""Chat template formatting for multimodal conversations, using only built-in Spark functions.

A turn is rendered as ``<turn role="ROLE">``, its parts, ``</turn>`` and a newline. Text is unchanged
except that ``&`` and ``<`` are escaped as ``&amp;`` and ``&lt;``, so it cannot be mistaken for a marker
and the original is always recoverable. Each non-text part becomes a placeholder such as ``<image/>``
and is recorded with its offset and the number of tokens that a model expands it to.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.operators.lookup import lookup
from starwright.operators.numbering import (
    with_dense_key,
    with_unique_ids,
    with_running_totals,
)
from starwright.sources.tables import materialize

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
TURNS_PER_SEGMENT = 256
TRAINED_ROLE = "assistant"

_ESCAPES = {"&": "&amp;", "<": "&lt;"}
_ROLE_ESCAPES = {**_ESCAPES, '"': "&quot;"}
_TURN_END = "</turn>\n"
_SEGMENT_KEY = ("conv_id", "segment")
_TURN_ORDER = ("turn", "role", "parts")


@dataclass(frozen=True)
class PartVisitor:
    """Renders a part as escaped text or a placeholder, with one method per part type.

    Override a method, or add a ``visit_<type>``, to support another model. A size that is null,
    non-positive or NaN counts as one tile, second or page.
    """

    tile_pixels: int = 448
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 768

    def visit(self, part: Column) -> Column:
        """Dispatch on the part type. Null is treated as text, and unknown types as generic attachments."""
        part_type = F.coalesce(part["type"], F.lit("text"))
        piece = self.placeholder("attachment", part, F.lit(1))
        for known_type in (
            name.removeprefix("visit_")
            for name in dir(self)
            if name.startswith("visit_")
        ):
            piece = F.when(
                part_type == known_type, getattr(self, f"visit_{known_type}")(part)
            ).otherwise(piece)
        return piece

    def visit_text(self, part: Column) -> Column:
        return _make_piece(_escape(part["text"], _ESCAPES), "text")

    def visit_image(self, part: Column) -> Column:
        tiles_x, tiles_y = (
            _to_unit_count(part[side] / self.tile_pixels)
            for side in ("width", "height")
        )
        return self.placeholder("image", part, tiles_x * tiles_y * self.tokens_per_tile)

    def visit_audio(self, part: Column) -> Column:
        return self.placeholder(
            "audio", part, _to_unit_count(part["seconds"]) * self.tokens_per_second
        )

    def visit_document(self, part: Column) -> Column:
        return self.placeholder(
            "document", part, _to_unit_count(part["pages"]) * self.tokens_per_page
        )

    def placeholder(self, kind: str, part: Column, token_count: Column) -> Column:
        """Build the placeholder for an attachment that expands to ``token_count`` tokens."""
        return _make_piece(F.lit(f"<{kind}/>"), kind, part["uri"], token_count)


def make_text_parts(text: Column) -> Column:
    """Build the ``parts`` array for a plain-text turn."""
    values = {"type": F.lit("text"), "text": text}
    fields = (
        values.get(name, F.lit(None)).cast(data_type).alias(name)
        for name, data_type in PART_FIELDS.items()
    )
    return F.array(F.struct(*fields))


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts``, an array of :data:`PART_FIELDS` structs.

    Conversations are split into segments of ``turns_per_segment`` turn numbers, so that very long ones
    are distributed across tasks. If duplicate or null turn numbers give a segment more rows than that, it
    is split into sections of that many rows; otherwise it has a single ``section``, 0. Concatenating the
    texts in ``segment`` and ``section`` order gives the full conversation. Each output row has ``text``,
    ``loss_spans`` covering the assistant's text, ``attachments`` in placeholder order, and the total
    ``attachment_tokens``. Offsets are zero-based code point positions within the section.

    Null roles, texts and arrays are treated as empty. A null ``conv_id`` forms its own conversation, and
    null turns sort last. Rows that tie on ``turn`` are all kept, ordered by role and parts. Other columns
    are ignored, and empty input returns no rows.
    """
    section_window = Window.partitionBy(*_SEGMENT_KEY, "section")
    role = F.coalesce(F.col("role"), F.lit("")).alias("role")
    parts = F.coalesce(F.col("parts"), F.array()).alias("parts")
    segment = F.coalesce(F.floor(F.col("turn") / turns_per_segment), F.lit(2**63 - 1))
    segmented_df = turns.select(
        "conv_id", segment.alias("segment"), "turn", role, parts
    )
    row_number = F.row_number().over(section_window.orderBy(*_TURN_ORDER))
    numbered_df = _with_sections(segmented_df, turns_per_segment).withColumn(
        "number", row_number
    )
    opening_tag = F.concat(
        F.lit('<turn role="'), _escape(F.col("role"), _ROLE_ESCAPES), F.lit('">')
    )
    body = F.coalesce(F.transform("parts", lambda part: visitor.visit(part)), F.array())
    prefix, suffix = (
        F.array(_make_piece(marker, "marker"))
        for marker in (opening_tag, F.lit(_TURN_END))
    )
    exploded_pieces = F.posexplode(F.concat(prefix, body, suffix)).alias(
        "order", "piece"
    )
    pieces_df = numbered_df.select(
        *_SEGMENT_KEY, "section", "number", "role", exploded_pieces
    ).select("*", "piece.*", F.length("piece.text").cast("long").alias("length"))
    running_window = section_window.orderBy("number", "order").rowsBetween(
        Window.unboundedPreceding, 0
    )
    offsets_df = pieces_df.withColumn(
        "start", F.sum("length").over(running_window) - F.col("length")
    )

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(condition, F.struct("start", *fields)))
        )

    is_loss_span = (
        (F.col("kind") == "text")
        & (F.col("role") == TRAINED_ROLE)
        & (F.col("length") > 0)
    )
    return offsets_df.groupBy(*_SEGMENT_KEY, "section").agg(
        F.array_join(collect_sorted(F.lit(True), "text")["text"], "").alias("text"),
        collect_sorted(is_loss_span, "length").alias("loss_spans"),
        collect_sorted(F.col("tokens").isNotNull(), "kind", "uri", "tokens").alias(
            "attachments"
        ),
        F.coalesce(F.sum("tokens"), F.lit(0)).alias("attachment_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into each turn's ``role`` and ``text``, leaving placeholders in the text."""
    raw_turns = F.filter(F.split(formatted, _TURN_END), lambda turn: turn != "")

    def parse_turn(turn: Column) -> Column:
        opening_tag = F.substring_index(turn, '">', 1)
        role = F.substring(opening_tag, len('<turn role="') + 1, F.length(opening_tag))
        text = F.substring(turn, F.length(opening_tag) + len('">') + 1, F.length(turn))
        return F.struct(_unescape(role).alias("role"), _unescape(text).alias("text"))

    return F.transform(raw_turns, parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without a separator."""
    spans = loss_spans.cast("array<struct<start: int, length: int>>")
    span_texts = F.transform(
        spans, lambda span: F.substring(formatted, span["start"] + 1, span["length"])
    )
    return _unescape(F.array_join(span_texts, ""))


def _with_sections(turns: DataFrame, max_rows: int) -> DataFrame:
    """Add a ``section`` column that splits segments with more than ``max_rows`` rows.

    Oversized segments are ranked across tasks, salted with a unique id to distribute even exact duplicates.
    """
    default_section = F.lit(0).cast("long")
    oversized = materialize(
        turns.groupBy(*_SEGMENT_KEY).count().filter(F.col("count") > max_rows)
    )
    if not oversized.row_count:
        return turns.withColumn("section", default_section)
    totals_df = with_running_totals(oversized, _SEGMENT_KEY, {"so_far": F.col("count")})
    first_ranks_df = totals_df.select(
        *_SEGMENT_KEY, (F.col("so_far") - F.col("count")).alias("first_rank")
    )
    joined_df = lookup(
        turns, oversized.derive(first_ranks_df), _SEGMENT_KEY, "left", match_nulls=True
    )
    salted_df = with_unique_ids(joined_df.filter(F.isnotnull("first_rank")), "tag")
    ranked_df = with_dense_key(salted_df, "rank", [*_SEGMENT_KEY, *_TURN_ORDER, "tag"])
    split_df = ranked_df.select(
        *turns.columns, F.expr(f"(rank - first_rank) div {max_rows:d}").alias("section")
    )
    return split_df.union(
        joined_df.filter(F.isnull("first_rank")).select(*turns.columns, default_section)
    )


def _make_piece(
    text: Column,
    kind: str,
    uri: Column | None = None,
    token_count: Column | None = None,
) -> Column:
    return F.struct(
        text.alias("text"),
        F.lit(kind).alias("kind"),
        F.lit(uri).cast("string").alias("uri"),
        F.lit(token_count).cast("long").alias("tokens"),
    )


def _to_unit_count(size: Column) -> Column:
    return F.when((size > 0) & (size < 2**31), F.ceil(size)).otherwise(1).cast("long")


def _escape(text: Column, escapes: dict[str, str]) -> Column:
    text = F.coalesce(text, F.lit(""))
    for char, escaped in escapes.items():
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return text


def _unescape(text: Column) -> Column:
    for char, escaped in reversed(_ROLE_ESCAPES.items()):
        text = F.replace(text, F.lit(escaped), F.lit(char))
    return text
