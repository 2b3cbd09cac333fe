"""Render conversations and their loss mask spans with a compiled template, and parse them back.

Rendering a turn depends only on that turn and its position. Long conversations are therefore bucketed
by turn number and rendered across tasks, so no task has to hold an entire conversation in memory.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelrank.llm.arrays import column, clean_text_column
from panelrank.llm.templates import Escaper, Template, Turn

TAGGED_CONTROL_TOKENS = ("<turn>", "<text>", "</turn>")
TAGGED_TEMPLATE_SOURCE = """\
{%- for message in messages -%}
    <turn>{{ message.role | escape }}<text>
    {%- if message.role == generating_role -%}
        {% generation %}{{ message.content | escape }}{% endgeneration %}
    {%- else -%}
        {{ message.content | escape }}
    {%- endif -%}
    </turn>{{ '\\n' }}
{%- endfor -%}
{%- if add_generation_prompt %}<turn>{{ generating_role | escape }}<text>{% endif -%}
"""

_TAGGED_TURN_RE = re.compile(r"<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)
_PARTS_SCHEMA = "first_turn bigint, is_whole boolean, text string, loss_spans array<struct<start: int, end: int>>"
_DIGESTS_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_BATCH_ROWS = 64


def tagged_template(
    generating_role: str = "assistant", add_generation_prompt: bool = False
) -> Template:
    """Build the newline-terminated ``<turn>ROLE<text>TEXT</turn>`` template, with loss on ``generating_role`` text."""
    return Template(
        TAGGED_TEMPLATE_SOURCE,
        TAGGED_CONTROL_TOKENS,
        generating_role=generating_role,
        add_generation_prompt=add_generation_prompt,
    )


def format_conversations(
    turns: DataFrame,
    template: Template | None = None,
    *,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    part_turns: int = 1024,
    part_characters: int = 1 << 20,
) -> DataFrame:
    """Render conversations as rows of id, ``first_turn``, ``is_whole``, ``text`` and ``loss_spans`` (in code points).

    A conversation usually produces one row. It is split into parts at turn boundaries if its turn numbers
    cross a multiple of ``part_turns`` or its text exceeds ``part_characters``. Concatenating the parts in
    ``first_turn`` order reproduces the full text exactly. The template defaults to ``tagged_template()``.

    Turns are sorted by turn number, nulls last, with ties broken by role and then text. A null role or text
    is treated as empty, and text is never truncated. Duplicate rows become duplicate turns. Rows with a
    null id form one conversation. Other columns are ignored. Empty input produces empty output.
    """
    template = template or tagged_template()
    # Wrap the id and bucket number in a struct to make the join key null-safe.
    bucketed_turns = turns.select(
        column(turns, id_column).alias("id"),
        column(turns, turn_column).alias("turn"),
        clean_text_column(turns, role_column).alias("role"),
        clean_text_column(turns, text_column).alias("content"),
    ).withColumn("stretch", expr(f"struct(id, floor(turn / {part_turns}) AS number)"))
    conversation_window = Window.partitionBy("stretch.id")
    turn_offset = F.sum("count").over(
        conversation_window.orderBy(asc_nulls_last("stretch.number"))
    ) - col("count")
    total_turns = F.sum("count").over(conversation_window)
    bucket_offsets = (
        bucketed_turns.groupBy("stretch")
        .count()
        .select("stretch", turn_offset.alias("before"), total_turns.alias("length"))
    )
    sorted_turns = (
        bucketed_turns.repartition("stretch")
        .join(bucket_offsets, "stretch")
        .sortWithinPartitions("stretch", "turn", "role", "content")
        .select("id", "before", "length", "role", "content")
    )
    parts = _map_rows(
        sorted_turns,
        lambda rows: _render_parts(rows, template, part_characters),
        _PARTS_SCHEMA,
    )
    return parts.withColumnRenamed("id", id_column)


def compute_round_trip_digests(
    parts: DataFrame, *, id_column: str = "conv_id"
) -> DataFrame:
    """Parse and hash ``tagged_template`` output to verify that the turns and loss mask are recoverable.

    Returns, per conversation: ``n_turns``; ``turns_sha256`` of each turn's newline-terminated role and text;
    ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans; and ``formatted_chars``.
    Single-part conversations are hashed map-side. Only multi-part conversations have their text shuffled,
    so that the parts can be hashed in order, because partial SHA-256 digests cannot be combined.
    """
    parts = parts.select(
        column(parts, id_column).alias("id"), *StructType.fromDDL(_PARTS_SCHEMA).names
    )
    digests_and_parts = _map_rows(
        parts,
        lambda rows: (
            _compute_digest([row]) if row["is_whole"] else row for row in rows
        ),
        f"{_PARTS_SCHEMA}, {_DIGESTS_SCHEMA}",
    )
    sorted_rows = digests_and_parts.repartition("id").sortWithinPartitions(
        "id", "first_turn"
    )
    return _map_rows(
        sorted_rows, _digest_split_conversations, _DIGESTS_SCHEMA
    ).withColumnRenamed("id", id_column)


class _PartBuffer:
    """Accumulates the rendered text and loss spans of one conversation part."""

    def __init__(self, first_turn: int):
        self.first_turn = first_turn
        self.pieces = []
        self.spans = []
        self.size = 0

    def write(self, text: str, masked: bool) -> None:
        start, self.size = self.size, self.size + len(text)
        self.pieces.append(text)
        if masked and text:
            extends_last_span = self.spans and self.spans[-1][1] == start
            self.spans.append(
                (self.spans.pop()[0] if extends_last_span else start, self.size)
            )

    def row(self, conversation_id: object, last_turn: Turn) -> dict:
        return {
            "id": conversation_id,
            "first_turn": self.first_turn,
            "is_whole": self.first_turn == 0
            and last_turn.position == last_turn.length - 1,
            "text": "".join(self.pieces),
            "loss_spans": self.spans,
        }


def _render_parts(
    rows: Iterable[dict], template: Template, part_characters: int
) -> Iterator[dict]:
    for (conversation_id, turn_offset), bucket_rows in groupby(
        rows, itemgetter("id", "before")
    ):
        part, turn = _PartBuffer(turn_offset), None
        for position, row in enumerate(bucket_rows, turn_offset):
            if turn and part.size >= part_characters:
                yield part.row(conversation_id, turn)
                part = _PartBuffer(position)
            turn = Turn(row["role"], row["content"], position, row["length"])
            if position == 0:
                template.header(None, part.write)
            template.turn(turn, part.write)
            if position == turn.length - 1:
                template.footer(None, part.write)
        yield part.row(conversation_id, turn)


def _compute_digest(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for part in parts:
        totals["id"] = part["id"]
        totals["formatted_chars"] += len(part["text"])
        for role, text in _TAGGED_TURN_RE.findall(part["text"]):
            turns_hash.update(
                f"{Escaper.unescape(role)}\n{Escaper.unescape(text)}\n".encode()
            )
            totals["n_turns"] += 1
        for span in part["loss_spans"]:
            loss_text = Escaper.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _digest_split_conversations(rows: Iterable[dict]) -> Iterator[dict]:
    for (_, has_digest), parts in groupby(
        rows, lambda row: (row["id"], row["text"] is None)
    ):
        yield next(parts) if has_digest else _compute_digest(parts)


def _map_rows(df: DataFrame, func, output_ddl: str) -> DataFrame:
    """Stream each partition through ``func``, which must yield rows with ``id`` and the columns in ``output_ddl``."""
    schema = StructType([df.schema["id"], *StructType.fromDDL(output_ddl)]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_BATCH_ROWS)
        )
        for output_rows in batched(
            func(row for chunk in chunks for row in chunk.to_pylist()), _BATCH_ROWS
        ):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(map_batches, schema)
