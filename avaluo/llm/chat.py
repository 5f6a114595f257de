"""Conversation formatting for training, with round-trip validation.

Each conversation is formatted in size-bounded parts that concatenate to its full text, so a very
long one is distributed across tasks and never has to fit in memory. Most have a single part,
flagged ``whole`` so that downstream steps can process it locally without another shuffle.
"""

import hashlib
import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from avaluo.llm.batches import text_or_empty
from avaluo.llm.chat_template import ChatTemplate

_ROWS_PER_BATCH = 64


def _map_partitions(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: StructType
) -> DataFrame:
    """Apply ``func`` to each partition's row iterator."""
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
        for output_rows in itertools.batched(func(rows), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def _map_sorted_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    sort_keys: Sequence[str],
    func: Callable[[Iterator[dict]], Iterable[dict]],
    output_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each group's sorted rows, returning the keys and ``output_ddl`` columns."""
    schema = StructType(
        [*(df.schema[key] for key in group_keys), *StructType.fromDDL(output_ddl)]
    )

    def process_groups(rows: Iterator[dict]) -> Iterator[dict]:
        groups = itertools.groupby(
            rows, lambda row: {key: row[key] for key in group_keys}
        )
        return (key | result for key, group in groups for result in func(group))

    sorted_df = df.repartition(*group_keys).sortWithinPartitions(
        *map(asc_nulls_last, [*group_keys, *sort_keys])
    )
    return _map_partitions(sorted_df, process_groups, schema)


def _with_sections(turns_df: DataFrame, size: int) -> DataFrame:
    """Add ``section``, plus a null-text sentinel in section 0 of conversations with other sections."""
    section_col = expr(f"turn DIV {size}").alias("section")
    text_cols = (text_or_empty(name).alias(name) for name in ("role", "text"))
    df = turns_df.select("conv_id", section_col, "turn", *text_cols)
    sentinels_df = df.where("section IS DISTINCT FROM 0").select("conv_id").distinct()
    return df.unionByName(
        sentinels_df.withColumn("section", lit(0)), allowMissingColumns=True
    )


def _pieces(
    rows: Iterator[dict], max_turns: int, max_chars: int
) -> Iterator[tuple[list[tuple[str, str]], bool]]:
    """Split a section into parts, yielding each one's turns and whether it is the whole conversation."""
    part, char_count, is_whole = [], 0, True
    for row in rows:
        is_whole &= row["section"] == 0 and row["text"] is not None
        if row["text"] is None:
            continue
        if len(part) == max_turns or part and char_count + len(row["text"]) > max_chars:
            yield part, False
            part, char_count, is_whole = [], 0, False
        part.append((row["role"], row["text"]))
        char_count += len(row["text"])
    if part:
        yield part, is_whole


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    part_turns: int = 256,
    part_characters: int = 2**20,
) -> DataFrame:
    """Build the ``formatted`` parts of each conversation from (conv_id, turn, role, text) rows.

    ``section`` is the turn number divided by ``part_turns``. Within it, ``piece`` indexes parts of
    at most ``part_turns`` rows and ``part_characters``; an oversized turn gets its own part.
    ``loss_spans`` holds the ``start`` and ``end`` code point offsets of text from ``loss_roles``.
    A part is ``whole`` if it is in section 0 and is the conversation's only part.

    Rows are sorted by turn (nulls last), then role and text; duplicates are kept as repeated turns.
    A null role or text becomes empty, null ids form one conversation, and other columns are ignored.
    """

    def format_section(rows: Iterator[dict]) -> Iterator[dict]:
        for index, (part, is_whole) in enumerate(
            _pieces(rows, part_turns, part_characters)
        ):
            formatted, parsed = template.format(part)
            spans = [
                (turn.start, turn.end) for turn in parsed if turn.role in loss_roles
            ]
            yield {
                "piece": index,
                "whole": is_whole,
                "formatted": formatted,
                "loss_spans": spans,
            }

    output_ddl = """piece int, whole boolean, formatted string,
        loss_spans array<struct<start: int, end: int>>"""
    group_keys = ["conv_id", "section"]
    sort_keys = ["turn", "role", "text"]
    return _map_sorted_groups(
        _with_sections(turns_df, part_turns),
        group_keys,
        sort_keys,
        format_section,
        output_ddl,
    )


def audit_conversations(
    parts_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and digests for each conversation by parsing only its formatted parts.

    ``turns_sha256`` hashes the newline-terminated role and text of each of the ``n_turns`` turns;
    ``loss_sha256`` hashes the unescaped text in the loss spans, whose length is ``loss_chars``.

    Whole parts are audited map-side, so only their digests are shuffled. Hashing is inherently
    sequential, so the parts of a longer conversation are streamed through a single task.
    """

    def compute_audit(rows: Iterable[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for row in rows:
            totals["formatted_chars"] += len(row["formatted"])
            for turn in template.parse(row["formatted"]):
                turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
                totals["n_turns"] += 1
            for span in row["loss_spans"]:
                text = template.unescape(row["formatted"][span["start"] : span["end"]])
                loss_hash.update(text.encode())
                totals["loss_chars"] += len(text)
        return totals | {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }

    def audit_whole_parts(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            yield (
                {"conv_id": row["conv_id"], "audit": compute_audit([row])}
                if row["whole"]
                else row
            )

    def finalize_audit(rows: Iterator[dict]) -> list[dict]:
        first_row = next(rows)
        return [first_row["audit"] or compute_audit(itertools.chain([first_row], rows))]

    output_ddl = """n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
        formatted_chars bigint"""
    projected_df = parts_df.select(
        "conv_id", "section", "piece", "whole", "formatted", "loss_spans"
    )
    schema = projected_df.schema.toNullable().add(
        "audit", StructType.fromDDL(output_ddl)
    )
    partial_df = _map_partitions(projected_df, audit_whole_parts, schema)
    return _map_sorted_groups(
        partial_df, ["conv_id"], ["section", "piece"], finalize_audit, output_ddl
    )
