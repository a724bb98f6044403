"""Chat formatting that is checked by a grammar round trip.

Every turn is rendered between the markers of its role. The rendered text is
parsed again by a deterministic parser and compared with the source; where they
differ, the control strings inside the turn are escaped, and the comparison is
repeated. Escaping adds one backslash after the first character of a control string
(``[INST]`` becomes ``[\\INST]``), and parsing removes one, so it is reversible.

Turns are formatted one by one. The concatenation of a conversation's segments, in
order of their turns, is its formatted text, so a conversation of any length is
written and read in constant memory.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Markers before and after a turn of each role; any other role is named inside its opening marker.
MARKERS = {"user": ("[INST] ", " [/INST]"), "assistant": ("<s>", "</s>"), "system": ("<<SYS>>", "<</SYS>>")}
_OTHER = ("<<TURN>>", "<</TURN>>")
_CONTROL = r"(?:/?INST\]|/?s>|</?SYS>>|</?TURN>>)"
_PLAIN = re.compile(r"([\[<])(\\*" + _CONTROL + ")")
_ESCAPED = re.compile(r"([\[<])\\(\\*" + _CONTROL + ")")


def escape(text: str) -> str:
    """Mark every control string inside a text as ordinary text."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1\2", text)


def _render(role: str, body: str) -> tuple[str, int]:
    """A turn between its markers, and where its body starts."""
    if role in MARKERS:
        before, after = MARKERS[role]
    else:
        before, after = f"{_OTHER[0]}{escape(json.dumps(role))}\n", _OTHER[1]
    return before + body + after, len(before)


def parse(formatted: str) -> Iterator[tuple[str, str, int, int]]:
    """Role, text, and start and end of the body of each turn; raises ValueError where the grammar is broken."""
    at = 0
    while at < len(formatted):
        for role, (before, after) in [*MARKERS.items(), (None, _OTHER)]:
            if formatted.startswith(before, at):
                break
        else:
            raise ValueError(f"no turn starts at character {at}")
        start = at + len(before)
        if role is None:
            line = formatted.index("\n", start)
            role, start = json.loads(unescape(formatted[start:line])), line + 1
        end = formatted.index(after, start)
        yield role, unescape(formatted[start:end]), start, end
        at = end + len(after)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """Formatted turn with the start and end of its body, which reads back as exactly this role and text."""
    for body in (text, escape(text)):
        formatted, start = _render(role, body)
        try:
            same = [(x, y) for x, y, _, _ in parse(formatted)] == [(role, text)]
        except ValueError:
            same = False
        if same:
            return formatted, start, start + len(body)
    raise ValueError("the turn does not survive its round trip")


def format_turns(turns: DataFrame) -> DataFrame:
    """Formatted segment of every turn, with the part of it that a model is trained on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a NULL role or text
    counts as empty, and other columns are ignored. ``loss_start`` and ``loss_end``
    delimit an assistant's text within ``segment`` and are equal for other roles.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles = [x or "" for x in batch.column("role").to_pylist()]
            made = [format_turn(role, text or "") for role, text in zip(roles, batch.column("text").to_pylist(), strict=True)]
            ends = [end if role == "assistant" else start for role, (_, start, end) in zip(roles, made, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pa.array([x[0] for x in made], pa.string()), pa.array([x[1] for x in made], pa.int64()), pa.array(ends, pa.int64())],
                ["conv_id", "turn", "segment", "loss_start", "loss_end"],
            )

    columns = [F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text"]
    return turns.select(*columns).mapInArrow(run, "conv_id long, turn long, segment string, loss_start long, loss_end long")


class _Digest:
    """Running figures of one conversation."""

    def __init__(self, conv_id: int):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.source, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, segment: str, loss_start: int, loss_end: int) -> None:
        for role, text, _, _ in parse(segment):
            self.turns += 1
            self.source.update(f"{role}\n{text}\n".encode())
        learned = unescape(segment[loss_start:loss_end])
        self.loss.update(learned.encode())
        self.loss_chars += len(learned)
        self.chars += len(segment)

    def row(self) -> dict:
        return {
            "conv_id": self.conv_id,
            "n_turns": self.turns,
            "turns_sha256": self.source.hexdigest(),
            "loss_chars": self.loss_chars,
            "loss_sha256": self.loss.hexdigest(),
            "formatted_chars": self.chars,
        }


_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def read_back(segments: DataFrame) -> DataFrame:
    """Digests of each conversation, parsed from the output of ``format_turns`` alone.

    Turns follow ``turn`` (NULL first); turns of the same number follow their formatted text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, segment, start, end in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "segment", "loss_start", "loss_end")), strict=True):
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = _Digest(conv_id)
                current.add(segment, start, end)
            yield pa.RecordBatch.from_pylist(done, _DIGESTS)
        if current:
            yield pa.RecordBatch.from_pylist([current.row()], _DIGESTS)

    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "segment")
    return ordered.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
