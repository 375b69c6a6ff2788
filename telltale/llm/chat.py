"""Format and parse conversations for chat training, using only native Spark expressions.

A message consists of ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Consecutive
turns with the same role are merged into one message, separated by ``<|im_sep|>``. Text is escaped by
inserting a backslash after every ``<`` that precedes ``|`` or a backslash, which is reversible and
prevents special token injection. Roles are URL-encoded for the same reason.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    floor,
    get,
    isnull,
    length,
    lit,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from telltale.llm.columns import index_range, let, null_to_empty, with_generated_column

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
PREFIX_SUM_BLOCK_SIZE = 128


def format_conversations(
    df: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training samples, with one shuffle.

    Returns ``conv_id``, ``part``, ``n_messages``, the formatted ``text``, and ``loss_spans``: the
    ``start`` and exclusive ``end``, in code points, of each turn's text whose role is in ``loss_roles``.
    Each sample is a single value and must fit in task memory. For unbounded conversations, ``turns_per_part``
    splits them by turn number into parts that separate tasks can build; otherwise ``part`` is 0.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role and then text,
    and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. Other columns are ignored,
    and empty input returns an empty DataFrame.
    """
    part = (
        floor(col("turn") / turns_per_part) if turns_per_part else lit(0).cast("long")
    )
    turn_struct = struct(
        isnull("turn"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    escaped_turns = transform(
        sort_array(collect_list(turn_struct)),
        lambda turn: struct(
            url_encode(turn["role"]).alias("role"), escape(turn["text"]).alias("text")
        ),
    )
    samples_df = df.groupBy("conv_id", part.alias("part")).agg(
        escaped_turns.alias("sorted")
    )
    samples_df = with_generated_column(samples_df, "turns", col("sorted"))
    return with_generated_column(
        samples_df, "messages", _merge_turns_into_messages(col("turns"))
    ).select(
        "conv_id",
        "part",
        size("messages").cast("long").alias("n_messages"),
        array_join("messages", "").alias("text"),
        _compute_loss_spans(col("turns"), loss_roles).alias("loss_spans"),
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted sample into the ``role`` and ``text`` of each original turn."""

    def split_message(message: Column, role: Column) -> Column:
        body = substring(
            message, length(role) + 2, length(message) - length(role) - 1 - len(END)
        )
        return transform(
            split(body, re.escape(SEPARATOR)),
            lambda turn_text: struct(
                url_decode(role).alias("role"), unescape(turn_text).alias("text")
            ),
        )

    messages = array_remove(split(text, re.escape(START)), "")
    return flatten(
        transform(
            messages,
            lambda message: let(
                substring_index(message, "\n", 1),
                lambda role: split_message(message, role),
            ),
        )
    )


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Return the unescaped text of each span in a formatted sample."""

    def extract_span(utf32_bytes: Column, span: Column) -> Column:
        # Include the character before the span, because the decoder would drop a leading byte order mark.
        padded_bytes = substring(
            utf32_bytes, 4 * span["start"] - 3, 4 * (span["end"] - span["start"] + 1)
        )
        return unescape(substr(decode(padded_bytes, "UTF-32"), lit(2)))

    return let(
        encode(text, "UTF-32"),
        lambda utf32_bytes: transform(
            spans, lambda span: extract_span(utf32_bytes, span)
        ),
    )


def escape(text: Column) -> Column:
    return replace(replace(text, lit("<\\"), lit("<\\\\")), lit("<|"), lit("<\\|"))


def unescape(text: Column) -> Column:
    return replace(text, lit("<\\"), lit("<"))


def _is_message_start(turns: Column, index: Column) -> Column:
    return ~turns[index]["role"].eqNullSafe(get(turns, index - 1)["role"])


def _merge_turns_into_messages(turns: Column) -> Column:
    def build_message(starts: Column, message_index: Column) -> Column:
        start = starts[message_index]
        end = coalesce(get(starts, message_index + 1), size(turns))
        body = array_join(F.slice(turns, start + 1, end - start)["text"], SEPARATOR)
        return concat(lit(START), turns[start]["role"], lit("\n"), body, lit(END))

    message_starts = F.filter(
        index_range(size(turns)), lambda index: _is_message_start(turns, index)
    )
    return let(
        message_starts,
        lambda starts: transform(starts, lambda _, i: build_message(starts, i)),
    )


def _compute_loss_spans(turns: Column, loss_roles: Sequence[str]) -> Column:
    def compute_formatted_length(turn: Column, index: Column) -> Column:
        header_length = (
            when(index > 0, len(END)).otherwise(0)
            + len(START)
            + length(turn["role"])
            + 1
        )
        return when(_is_message_start(turns, index), header_length).otherwise(
            len(SEPARATOR)
        ) + length(turn["text"])

    def build_span(turn: Column, end: Column) -> Column:
        is_loss_role = turn["role"].isin([url_encode(lit(role)) for role in loss_roles])
        return when(
            is_loss_role,
            struct((end - length(turn["text"])).alias("start"), end.alias("end")),
        )

    return array_compact(
        zip_with(
            turns, _prefix_sums(transform(turns, compute_formatted_length)), build_span
        )
    )


def _prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums block by block, because each append copies the whole array."""

    def scan(numbers: Column, initial: Column) -> Column:
        return aggregate(
            numbers,
            array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def split_into_blocks(numbers: Column) -> Column:
        n_blocks = ceil(size(numbers) / PREFIX_SUM_BLOCK_SIZE).cast("int")
        return transform(
            index_range(n_blocks),
            lambda i: F.slice(
                numbers, i * PREFIX_SUM_BLOCK_SIZE + 1, PREFIX_SUM_BLOCK_SIZE
            ),
        )

    def scan_blocks(blocks: Column) -> Column:
        block_totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda acc, x: acc + x)
        )
        return let(
            scan(block_totals, lit(0)),
            lambda offsets: transform(
                blocks,
                lambda block, i: F.slice(
                    scan(block, offsets[i]), 2, PREFIX_SUM_BLOCK_SIZE
                ),
            ),
        )

    return flatten(let(let(values, split_into_blocks), scan_blocks))
