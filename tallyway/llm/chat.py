"""Format chats from an event log: replay the events into final messages, then render them with a loss mask.

A turn is rendered as ``<|im_start|>ROLE``, a newline, the text, ``<|im_end|>`` and a newline. In roles and text,
backslashes are doubled and a backslash is inserted inside ``<|``, so that content cannot inject turn delimiters.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, floor, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tallyway.session import register_module_by_value

register_module_by_value(__name__)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Event types that replace a message's text. A ``delta`` appends to it, and a ``delete`` removes the message.
REPLACE_EVENT_TYPES = ("message", "edit", "regenerate")

TURNS_PER_SECTION = 64
CHARS_PER_PART = 1_000_000

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)
_ESCAPE_PATTERN = re.compile(r"\\(.)")


def turns_as_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (``conv_id``, ``turn``, ``role``, ``text``) to a log with one message event per row."""
    defaults = (
        lit(None).cast("string").alias("message_id"),
        lit(0).alias("seq"),
        lit("message").alias("kind"),
    )
    return turns.select("conv_id", "turn", *defaults, "role", "text")


def format_chats(
    events: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Render conversations as rows of ``conv_id``, ``section``, ``part``, ``whole``, ``text`` and ``loss_spans``.

    The input columns are ``conv_id``, ``turn``, ``message_id``, ``seq``, ``kind``, ``role`` and ``text``. Events for
    each turn and message ID are replayed in ``seq`` order; see ``REPLACE_EVENT_TYPES``. Deltas after a delete and
    unknown event types are ignored. The last non-null role is used. ``loss_spans`` cover the text of
    ``trained_roles``, as zero-based code point offsets with an exclusive ``end``.

    Most conversations fit in one row. Longer ones are split at turn boundaries to limit task and row size: first into
    sections of ``TURNS_PER_SECTION`` turn numbers, then into parts of about ``CHARS_PER_PART`` characters. To rebuild
    the text, concatenate the rows ordered by section (nulls last) and part. ``whole`` is true for a section 0 row
    that contains the entire conversation.

    A null text or role is treated as empty. Null turns and sequence numbers sort last, and all rows with a null
    ``conv_id`` form one conversation. Ties are broken by message ID, kind, role and text. Duplicate events with a
    message ID are treated as redeliveries and deduplicated; each event without one is a separate message. Other
    columns are ignored. A conversation with no final messages produces no rows.
    """

    def render_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, section), group in groupby(rows, itemgetter(0, 1)):
            _, _, has_more_sections, *_ = first = next(group)
            parts = _render(
                _replay_events(row[3:] for row in chain([first], group)),
                trained_roles,
                CHARS_PER_PART,
            )
            for part, (rendered, next_rendered) in enumerate(
                pairwise(chain(parts, [None]))
            ):
                is_whole = (
                    section == part == 0
                    and not has_more_sections
                    and next_rendered is None
                )
                yield conv_id, section, part, is_whole, *rendered

    section = floor(col("turn") / TURNS_PER_SECTION).alias("section")
    event_cols = (
        "turn",
        "message_id",
        "seq",
        "kind",
        "role",
        make_valid_utf8("text").alias("text"),
    )
    log = events.select(
        "conv_id", section, lit(None).cast("boolean").alias("continued"), *event_cols
    )
    # If a conversation has other sections, add a marker row to section 0. It has no event data and sorts first.
    markers = log.where("section IS DISTINCT FROM 0").select("conv_id").distinct()
    log = log.unionByName(
        markers.selectExpr("conv_id", "0L AS section", "true AS continued"),
        allowMissingColumns=True,
    )
    log = log.repartition("conv_id", "section").sortWithinPartitions(
        [asc_nulls_last(name) for name in log.columns]
    )
    fields = "section long, part int, whole boolean, text string, loss_spans array<struct<start: long, end: long>>"
    return _map_rows(log, render_partition, fields)


def summarize_formatted_chats(formatted: DataFrame) -> DataFrame:
    """Parse the output of ``format_chats`` and return one row of counts and digests per conversation.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. Rows marked ``whole`` are processed without a shuffle.
    Only the remaining rows are shuffled, and their parts are hashed incrementally.
    """

    def summarize_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, text, spans in parts:
                formatted_chars += len(text)
                for role, content in parse(text):
                    n_turns += 1
                    turns_hash.update(f"{role}\n{content}\n".encode())
                for span in spans:
                    loss_text = unescape(text[span["start"] : span["end"]])
                    loss_chars += len(loss_text)
                    loss_hash.update(loss_text.encode())
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    split_chats = formatted.where("NOT whole").repartition("conv_id")
    split_chats = split_chats.sortWithinPartitions(
        "conv_id", asc_nulls_last("section"), "part"
    )
    fields = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return _map_rows(
        formatted.where("whole")
        .union(split_chats)
        .select("conv_id", "text", "loss_spans"),
        summarize_partition,
        fields,
    )


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(
        lambda match: "\n" if match[1] == "n" else match[1], text
    )


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse rendered turns back into unescaped (role, text) pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def _replay_events(events: Iterable[tuple]) -> Iterator[tuple[str, str]]:
    """Replay sorted events and yield each final (role, text). Event tuples must start with turn and message ID."""
    for _, message_events in groupby(
        events, lambda event: event[:2] if event[1] is not None else object()
    ):
        role, chunks, deleted = "", [], False
        for (*_, event_type, new_role, text), _ in groupby(message_events):
            if event_type in REPLACE_EVENT_TYPES:
                chunks, deleted = [text or ""], False
            elif event_type == "delta" and not deleted:
                chunks.append(text or "")
            elif event_type == "delete":
                chunks, deleted = [], True
            else:
                continue
            role = role if new_role is None else new_role
        if chunks:
            yield role, "".join(chunks)


def _render(
    messages: Iterable[tuple[str, str]], trained_roles: Sequence[str], part_size: int
) -> Iterator[tuple]:
    chunks, spans, size = [], [], 0
    for role, text in messages:
        header = TURN_START + escape(role).replace("\n", "\\n") + "\n"
        body = escape(text)
        if role in trained_roles:
            spans.append((size + len(header), size + len(header) + len(body)))
        chunks += header, body, TURN_END
        size += len(header) + len(body) + len(TURN_END)
        if size >= part_size:
            yield "".join(chunks), spans
            chunks, spans, size = [], [], 0
    if chunks:
        yield "".join(chunks), spans


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], fields: str
) -> DataFrame:
    """Stream each partition's rows as tuples through ``func``, which yields tuples of ``conv_id`` and ``fields``."""
    schema = DataType.fromDDL(
        f"conv_id {df.schema['conv_id'].dataType.simpleString()}, {fields}"
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_chars = [], 0
        for row in func(
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch))
        ):
            buffer.append(row)
            buffered_chars += sum(len(value) for value in row if isinstance(value, str))
            if buffered_chars >= CHARS_PER_PART:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffered_chars = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return df.mapInArrow(map_batches, schema)
