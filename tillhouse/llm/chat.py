"""Formatting conversations with typed content for training. Built-in functions only.

A turn is a role and a list of parts. A visitor with one method per type of part flattens them: text
is written out, and an image, a recording or a document becomes a numbered placeholder::

    <turn>user
    What is in <image:1>?</turn>
    <turn>assistant
    A teapot &amp; two cups.</turn>

``&`` and ``<`` are escaped in roles and texts. Every ``<`` of the output thus belongs to the
template, so no text can forge a turn or a placeholder, and the output can be read back exactly.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    format_string,
    greatest,
    isnull,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

TURN_START, TURN_END = "<turn>", "</turn>\n"

# What is replaced in a text, in order. A role's line breaks are replaced too, since one ends it.
_TEXT_ESCAPES = (("&", "&amp;"), ("<", "&lt;"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "&#10;"))

_SEGMENT_KEY = ["conv_id", "segment"]


def estimate_tokens(text: Column) -> Column:
    """The usual estimate of one token per four bytes."""
    return ceil(octet_length(text) / 4)


@dataclass(frozen=True)
class PartVisitor:
    """Says what each type of part contributes, and how many tokens a model expands it to.

    A size that is missing or not positive counts as one patch, second or page.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256
    count_tokens: Callable[[Column], Column] = estimate_tokens

    def visit(self, part: Column) -> Column:
        """The piece of output for a part. One of a null or unknown type is taken as text."""
        return (
            when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Escaped text."""
        text = _escape(part["text"], _TEXT_ESCAPES)
        return _rendered_part("text", self.count_tokens(text), text=text)

    def visit_image(self, part: Column) -> Column:
        """One token per square patch."""
        columns, rows = (
            _unit_count(part[side] / self.patch_pixels) for side in ("width", "height")
        )
        return _rendered_part("image", columns * rows, uri=part["uri"])

    def visit_audio(self, part: Column) -> Column:
        """A fixed number of tokens per begun second."""
        return _rendered_part(
            "audio",
            _unit_count(part["seconds"]) * self.tokens_per_second,
            uri=part["uri"],
        )

    def visit_document(self, part: Column) -> Column:
        """A fixed number of tokens per page."""
        return _rendered_part(
            "document",
            _unit_count(part["pages"]) * self.tokens_per_page,
            uri=part["uri"],
        )


def content_part(kind: str, **fields: Column) -> Column:
    """A part of type ``kind`` with the given ``PART_FIELDS``; the others are null."""
    fields = {**fields, "type": lit(kind)}
    return struct(
        *(
            fields.get(name, lit(None)).cast(to).alias(name)
            for name, to in PART_FIELDS.items()
        )
    )


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Give turns that are plain ``text`` their ``parts``, replacing any column of that name."""
    return turns.withColumn("parts", array(content_part("text", text=col("text"))))


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    segment_turns: int = 256,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts``.

    There is one row per conversation and ``segment`` of ``segment_turns`` turn numbers, so that an
    endless conversation is spread over tasks. It has the ``formatted`` text, the ``loss_spans``
    that cover the text parts of ``trained_role``, the ``attachments`` in the order of their
    placeholders, and ``n_tokens`` with all placeholders expanded. Offsets count code points from 0.

    Null roles, texts, parts and lists of parts are empty, and long texts stay whole. Turns without
    a number come last, in a null segment. Turns with equal numbers are ordered by role and content,
    and repeated rows are all kept. A null ``conv_id`` is one conversation. No turns give no rows.
    """
    segment = Window.partitionBy(*_SEGMENT_KEY)
    in_turn_order = segment.orderBy(asc_nulls_last("turn"), "role", "parts")
    numbered = turns.select(
        "conv_id",
        expr(f"turn div {segment_turns}").alias("segment"),
        "turn",
        col("role").cast("string"),
        "parts",
    ).withColumn("turn", row_number().over(in_turn_order))

    header = concat(lit(TURN_START), _escape(col("role"), _ROLE_ESCAPES), lit("\n"))
    flattened = concat(
        array(_rendered_part("marker", visitor.count_tokens(header), text=header)),
        coalesce(transform("parts", visitor.visit), array()),
        array(
            _rendered_part(
                "marker", visitor.count_tokens(lit(TURN_END)), text=lit(TURN_END)
            )
        ),
    )
    pieces = numbered.select(
        *_SEGMENT_KEY, "turn", "role", posexplode(flattened).alias("place", "piece")
    ).select(*_SEGMENT_KEY, "turn", "role", "place", "piece.*")

    so_far = segment.orderBy("turn", "place").rowsBetween(Window.unboundedPreceding, 0)
    attached = col("text").isNull()
    placeholder = format_string("<%s:%d>", "type", "number")
    laid_out = (
        pieces.withColumn("number", count_if(attached).over(so_far))
        .withColumn("output", coalesce("text", placeholder))
        .withColumn("end", F.sum(length("output")).over(so_far))
        .withColumn("start", col("end") - length("output"))
    )

    def in_order(wanted: Column, *fields: str) -> Column:
        return sort_array(collect_list(when(wanted, struct("start", *fields))))

    trained = (
        (col("role") == trained_role) & (col("type") == "text") & (col("text") != "")
    )
    return laid_out.groupBy(*_SEGMENT_KEY).agg(
        array_join(in_order(lit(True), "output")["output"], "").alias("formatted"),
        in_order(trained, "end").alias("loss_spans"),
        in_order(attached, "end", "number", "type", "uri", "n_tokens").alias(
            "attachments"
        ),
        F.sum("n_tokens").alias("n_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted text, without its placeholders."""

    def read(turn: Column) -> Column:
        lines = split(turn, "\n", 2)
        text = regexp_replace(lines[1], "<[^>]*>", "")
        return struct(_unescape(lines[0]).alias("role"), _unescape(text).alias("text"))

    turn_pattern = f"(?s){TURN_START}(.*?){TURN_END}"
    return transform(regexp_extract_all(formatted, lit(turn_pattern), 1), read)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""

    def read(span: Column) -> Column:
        return substring(formatted, span["start"] + 1, span["end"] - span["start"])

    return _unescape(array_join(transform(loss_spans, read), ""))


def conversation_digests(segments: DataFrame) -> DataFrame:
    """Audit formatted segments: per conversation, sizes and digests of what reads back from them.

    ``turns_sha256`` covers each turn's role and text, both followed by a line break, and
    ``loss_sha256`` the text under the loss mask. SHA-256 can't be computed in pieces, so unlike the
    formatting this needs each conversation in one task.
    """

    def transcribe(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    def digest(text: Column) -> Column:
        ordered = struct(isnull("segment"), "segment", text.alias("text"))
        return sha2(array_join(sort_array(collect_list(ordered))["text"], ""), 256)

    read_back = segments.withColumns(
        {
            "turns": parse_turns(col("formatted")),
            "loss_text": extract_loss_text(col("formatted"), col("loss_spans")),
        }
    )
    return read_back.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        digest(array_join(transform("turns", transcribe), "")).alias("turns_sha256"),
        F.sum(length("loss_text")).alias("loss_chars"),
        digest(col("loss_text")).alias("loss_sha256"),
        F.sum(length("formatted")).alias("formatted_chars"),
        F.sum(F.size("attachments")).alias("n_attachments"),
        F.sum("n_tokens").alias("n_tokens"),
    )


def _rendered_part(
    kind: str, n_tokens: Column, text: Column | None = None, uri: Column | None = None
) -> Column:
    return struct(
        lit(kind).alias("type"),
        lit(text).cast("string").alias("text"),
        lit(uri).cast("string").alias("uri"),
        n_tokens.cast("long").alias("n_tokens"),
    )


def _unit_count(size: Column) -> Column:
    return greatest(ceil(size).try_cast("int"), lit(1)).cast("long")


def _escape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    text = coalesce(text, lit(""))
    return reduce(lambda done, pair: replace(done, *map(lit, pair)), escapes, text)


def _unescape(text: Column) -> Column:
    return _escape(
        text, tuple((escaped, plain) for plain, escaped in reversed(_ROLE_ESCAPES))
    )
