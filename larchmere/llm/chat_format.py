"""Format conversations with a chat template, and read them back."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larchmere.llm.chat_template import compile_template, unescape

# Every turn is set in control strings, all of which begin with <|. Escaped
# texts never hold these two characters in a row.
CHAT_TEMPLATE = (
    "{% for m in messages %}<|im_start|>{{ m.role | escape }}<|im_sep|>"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}<|im_end|>{% endfor %}"
)
# A longer conversation is formatted as several parts, so that a task holds
# only one part of it at a time.
PART_CHARS = 8 << 20
_ROWS = 1000


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(0, batch.num_rows, _ROWS):
            yield from batch.slice(k, _ROWS).to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = PART_CHARS) -> Iterator[pa.RecordBatch]:
    """Rows as batches of about ``size`` characters of their ``formatted`` text."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row.get("formatted") or "") + 100
        if chars > size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE, part_chars: int = PART_CHARS,
                         key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Render each conversation's turns, ordered by ``turn``, with ``template``.

    Returns ``key``, ``part`` (from 0), ``formatted`` and ``generated``: the
    character spans of the part that the model is trained to write. Templates
    see ``messages``, each with ``role`` and ``text``. A null role or text is
    empty; a null turn comes first; equal turns follow by role and text, and
    repeated rows are all kept. Rows without a key form one conversation. The
    parts of a conversation lie together, in order.
    """
    kind = turns.schema[key].dataType.simpleString()
    arrow = pa.schema([("key", pa.string()), ("part", pa.int32()), ("formatted", pa.string()),
                       ("generated", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

    def render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments_of = compile_template(template)

        def parts() -> Iterator[dict]:
            for conversation, messages in groupby(_rows(batches), lambda row: row["key"]):
                part, texts, spans, at = 0, [], [], 0
                for piece, generated in segments_of({"messages": messages}):
                    if at and at + len(piece) > part_chars:
                        yield {"key": conversation, "part": part, "formatted": "".join(texts), "generated": spans}
                        part, texts, spans, at = part + 1, [], [], 0
                    texts.append(piece)
                    if generated:
                        spans.append({"start": at, "end": at + len(piece)})
                    at += len(piece)
                yield {"key": conversation, "part": part, "formatted": "".join(texts), "generated": spans}

        yield from _batches(parts(), arrow)

    rows = turns.select(
        F.col(key).cast("string").alias("key"), F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    ordered = rows.repartition("key").sortWithinPartitions("key", "turn", "role", "text").select("key", "role", "text")
    formatted = ordered.mapInArrow(render, "key string, part int, formatted string, generated array<struct<start: long, end: long>>")
    return formatted.select(F.col("key").cast(kind).alias(key), "part", "formatted", "generated")


def _turns(parts: Iterator[dict]) -> Iterator[tuple[str, str]]:
    """Roles and texts of a conversation, from its formatted parts."""
    rest = ""
    for part in parts:
        *whole, rest = (rest + part["formatted"]).split("<|im_end|>")
        for turn in whole:
            role, _, text = turn.removeprefix("<|im_start|>").partition("<|im_sep|>")
            yield unescape(role), unescape(text)


def conversation_digests(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """Read the output of :func:`format_conversations` under the default template back.

    Returns ``key``; ``n_turns``; ``turns_sha256`` over role, line feed, text
    and line feed of each turn; ``loss_chars`` and ``loss_sha256`` of the
    generated text; and ``formatted_chars``. Takes the formatted conversations
    as they come, so that the parts of each are still in order.
    """
    kind = formatted.schema[key].dataType.simpleString()
    arrow = pa.schema([("key", pa.string()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                       ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[dict]:
            for conversation, parts in groupby(_rows(batches), lambda row: row["key"]):
                turns, loss, sizes = hashlib.sha256(), hashlib.sha256(), {"n": 0, "loss": 0, "formatted": 0}

                def seen(parts=parts, loss=loss, sizes=sizes):
                    for part in parts:
                        sizes["formatted"] += len(part["formatted"])
                        for span in part["generated"]:
                            text = unescape(part["formatted"][span["start"] : span["end"]])
                            loss.update(text.encode())
                            sizes["loss"] += len(text)
                        yield part

                for role, text in _turns(seen()):
                    turns.update(f"{role}\n{text}\n".encode())
                    sizes["n"] += 1
                yield {"key": conversation, "n_turns": sizes["n"], "turns_sha256": turns.hexdigest(), "loss_chars": sizes["loss"],
                       "loss_sha256": loss.hexdigest(), "formatted_chars": sizes["formatted"]}

        yield from _batches(digests(), arrow, 1 << 20)

    rows = formatted.select(F.col(key).cast("string").alias("key"), "formatted", "generated")
    schema = "key string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return rows.mapInArrow(read, schema).withColumn("key", F.col("key").cast(kind)).withColumnRenamed("key", key)
