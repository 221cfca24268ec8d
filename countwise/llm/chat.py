r"""Conversations as marked training text, with typed parts and a loss mask.

A turn becomes ``### role: text</turn>`` and a line feed.  Control strings that
occur in a role or text are escaped with a backslash, so any content can be read
back exactly.  Images, audio and documents become placeholders in the order of
the parts; what they refer to and how many tokens they will take is recorded
beside the text.

The output has one row per turn.  A conversation is the concatenation of its
rows in order; no step holds a whole conversation, however long.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tokens that stand for one unit of an attachment: an image, a second, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 512}

_END = "</turn>\n"
_CONTROL = re.compile(r"\\|#(?=##)|<(?=/turn>|image>|audio>|document>)")
_TURN = re.compile(r"### ((?:\\.|[^\\:])*): ((?:\\.|<(?!/turn>)|[^\\<])*)</turn>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)

_ATTACHMENTS = "array<struct<kind string, reference string, position int, tokens bigint>>"
_FORMATTED = f"formatted string, loss_start int, loss_end int, attachments {_ATTACHMENTS}"


def escape(text: str) -> str:
    """Put a backslash before every backslash and before what would read as a marker."""
    return _CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class Flattener:
    """Visits the parts of one turn and gathers its text and attachments."""

    def __init__(self, start: int):
        self.pieces: list[str] = []
        self.length = start
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind']}", self.visit_unknown)(part)

    def visit_text(self, part: dict) -> None:
        self._add(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        self._attach(part, 1)

    def visit_audio(self, part: dict) -> None:
        self._attach(part, part["units"] or 0)

    def visit_document(self, part: dict) -> None:
        self._attach(part, part["units"] or 0)

    def visit_unknown(self, part: dict) -> None:
        raise ValueError(f"unknown kind of part: {part['kind']!r}")

    def _attach(self, part: dict, units: float) -> None:
        tokens = round(units * UNIT_TOKENS[part["kind"]])
        record = {"kind": part["kind"], "reference": part["reference"], "position": self.length, "tokens": tokens}
        self.attachments.append(record)
        self._add(f"<{part['kind']}>")

    def _add(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


def format_turn(role: str | None, parts: list[dict], trained_role: str = "assistant") -> dict:
    """One formatted turn; the loss mask covers the content of ``trained_role`` alone."""
    head = f"### {escape(role or '').replace(':', chr(92) + ':')}: "
    content = Flattener(len(head))
    for kind, run in itertools.groupby(parts, lambda part: part["kind"]):
        # neighbouring texts are escaped as one, since a marker may arise where they meet
        for part in [{"kind": kind, "text": "".join(part["text"] or "" for part in run)}] if kind == "text" else run:
            content.visit(part)
    start, end = (len(head), content.length) if role == trained_role else (0, 0)
    return {
        "formatted": head + "".join(content.pieces) + _END, "loss_start": start, "loss_end": end,
        "attachments": content.attachments,
    }


def format_turns(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format every turn; rows keep their ``conv_id`` and ``turn``.

    ``turns`` has conv_id, turn, role and either ``text`` or ``parts``, an array
    of structs with kind (text, image, audio or document), text, reference and
    units (seconds or pages).  Null roles, texts and parts count as empty; all
    other columns are ignored.  Added are ``formatted``, the loss mask as
    ``loss_start`` and ``loss_end`` (characters of ``formatted``; equal if the
    turn is not trained on), and ``attachments`` with position and token count.
    """
    typed = "parts" in turns.columns

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = batch.column("content").to_pylist()
            contents = [c or [] for c in contents] if typed else [[{"kind": "text", "text": c}] for c in contents]
            rows = [format_turn(r, c, trained_role) for r, c in zip(batch.column("role").to_pylist(), contents)]
            columns = [pa.array([row[name] for row in rows], kind) for name, kind in kinds]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), *columns], ["conv_id", "turn", *(name for name, _ in kinds)]
            )

    record = pa.struct([("kind", pa.string()), ("reference", pa.string()), ("position", pa.int32()), ("tokens", pa.int64())])
    kinds = [("formatted", pa.string()), ("loss_start", pa.int32()), ("loss_end", pa.int32()), ("attachments", pa.list_(record))]
    source = turns.select("conv_id", "turn", "role", F.col("parts" if typed else "text").alias("content"))
    types = dict(source.dtypes)
    return source.mapInArrow(formatted, f"conv_id {types['conv_id']}, turn {types['turn']}, {_FORMATTED}")


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and digest each conversation.

    Returns per conv_id: ``n_turns``, ``turns_sha256`` (role, line feed, text,
    line feed of every turn), ``loss_chars`` and ``loss_sha256`` (the unescaped
    text under the loss mask) and ``formatted_chars``.  Turns are taken in
    order of turn, then of their formatted text.  A task reads sorted rows one
    after the other and keeps only running digests.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: list | None = None
        done: list[list] = []
        for batch in batches:
            columns = (batch.column(name).to_pylist() for name in ("conv_id", "formatted", "loss_start", "loss_end"))
            for conv_id, text, start, end in zip(*columns):
                if current is None or current[0] != conv_id:
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                    done.append(current)
                for role, content in _TURN.findall(text):
                    current[1] += 1
                    current[2].update(f"{unescape(role)}\n{unescape(content)}\n".encode())
                trained = unescape(text[start:end])
                current[3] += len(trained)
                current[4].update(trained.encode())
                current[5] += len(text)
            if len(done) > 1:
                yield table(done[:-1])
                done = done[-1:]
        if done:
            yield table(done)

    def table(rows: list[list]) -> pa.RecordBatch:
        values = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in column] for column in zip(*rows)]
        return pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(values, kinds)], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    ordered = formatted.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", "formatted", "loss_start", "loss_end")
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(
        digests, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
